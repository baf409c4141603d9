"""Entry point for running corpus jobs with ``python -m trendspark.llm``."""

from trendspark.llm.cli import main

if __name__ == "__main__":
    main()
