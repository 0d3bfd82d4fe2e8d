"""CLI entry point for ``python -m fairskies`` and ``spark-submit``."""

from fairskies.cli import main

main()
