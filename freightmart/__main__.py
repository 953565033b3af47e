"""Entry point for `python -m freightmart` and for spark-submit."""

from freightmart.cli import main

if __name__ == "__main__":
    main()
