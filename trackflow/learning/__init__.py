"""Multi-label neural network for predicting similar tracks, with data-parallel training on Spark."""
