"""CLI entry point for `python -m insiderlens` and `spark-submit`."""

from insiderlens.cli import main

if __name__ == "__main__":
    main()
