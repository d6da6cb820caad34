"""CLI entry point for `python -m basketry` and spark-submit."""

from basketry.cli import main

if __name__ == "__main__":
    main()
