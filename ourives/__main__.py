"""CLI entry point for `python -m ourives`."""

from ourives.cli import main

if __name__ == "__main__":
    main()
