"""Entry point for ``python -m trackflow``."""

from trackflow.cli import main

main()
