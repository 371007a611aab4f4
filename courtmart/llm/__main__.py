"""Entry point for ``python -m courtmart.llm`` and ``spark-submit``."""

from courtmart.llm.cli import main

if __name__ == "__main__":
    main()
