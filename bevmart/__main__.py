"""Entry point for `python -m bevmart` and `spark-submit`."""

from bevmart.cli import main

if __name__ == "__main__":
    main()
