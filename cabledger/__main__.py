"""Entry point for ``python -m cabledger`` and for ``spark-submit``."""

from cabledger.cli import main

if __name__ == "__main__":
    main()
