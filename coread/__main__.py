"""Entry point for ``python -m coread`` and ``spark-submit``."""

from coread.cli import main

if __name__ == "__main__":
    main()
