"""Entry point for ``python -m tillstats`` and for ``spark-submit``."""

from tillstats.cli import main

if __name__ == "__main__":
    main()
