"""Command-line entry point. See ``python -m callweave --help``."""

from callweave.cli import main

if __name__ == "__main__":
    main()
