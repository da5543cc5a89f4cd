"""Entry point for ``python -m sondeline`` and ``spark-submit``."""

from sondeline.cli import main

if __name__ == "__main__":
    main()
