"""CLI entry point for `python -m starwake` or `spark-submit starwake/__main__.py`."""

from starwake.cli import main

if __name__ == "__main__":
    main()
