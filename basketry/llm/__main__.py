"""Entry point for running the corpus jobs with `python -m basketry.llm` or spark-submit."""

from basketry.llm.cli import main

if __name__ == "__main__":
    main()
