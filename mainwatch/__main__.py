"""Entry point for ``python -m mainwatch`` and ``spark-submit``."""

from mainwatch.cli import main

if __name__ == "__main__":
    main()
