"""CLI entry point for the corpus queries: ``python -m trackflow.llm --help``."""

from trackflow.cli import discover_commands, main
from trackflow.llm import queries

if __name__ == "__main__":
    main(available=discover_commands(queries))
