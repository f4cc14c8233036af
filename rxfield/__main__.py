"""Entry point for ``python -m rxfield`` and for ``spark-submit``."""

from rxfield.cli import main

if __name__ == "__main__":
    main()
