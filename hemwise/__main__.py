"""Entry point for ``python -m hemwise`` and ``spark-submit``."""

from hemwise.cli import main

if __name__ == "__main__":
    main()
