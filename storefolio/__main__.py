"""CLI entry point for ``python -m storefolio`` and ``spark-submit``."""

from storefolio.cli import main

if __name__ == "__main__":
    main()
