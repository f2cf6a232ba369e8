"""CLI entry point for `python -m loamlab` and spark-submit."""

from loamlab.cli import main

if __name__ == "__main__":
    main()
