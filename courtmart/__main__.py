"""Entry point for ``python -m courtmart`` and ``spark-submit``."""

from courtmart.cli import main

if __name__ == "__main__":
    main()
