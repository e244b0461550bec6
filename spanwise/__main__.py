"""CLI entry point for ``python -m spanwise`` and ``spark-submit``."""

from spanwise.cli import main

if __name__ == "__main__":
    main()
