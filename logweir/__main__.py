"""CLI entry point for ``python -m logweir`` and ``spark-submit``."""

from logweir.cli import main

if __name__ == "__main__":
    main()
