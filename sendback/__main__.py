"""CLI entry point for ``python -m sendback``."""

from sendback.cli import main

if __name__ == "__main__":
    main()
