"""Command-line entry point for the corpus queries: ``python -m callweave.llm``."""

from callweave.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
