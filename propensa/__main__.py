"""CLI entry point for ``python -m propensa`` and ``spark-submit propensa/__main__.py``."""

from propensa.cli import main

main()
