"""CLI entry point for ``python -m plaintscope`` and ``spark-submit``."""

from plaintscope.cli import main

main()
