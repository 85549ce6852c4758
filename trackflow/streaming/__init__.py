"""Structured Streaming jobs. Each stores its checkpoint and tables in one output directory and resumes from there.

As in :mod:`trackflow.plans`, ``run_*`` functions take paths. Query functions run them over an entire input table
and return the final stored result.
"""
