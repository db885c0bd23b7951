"""CLI entry point for ``python -m fraudprep`` and ``spark-submit``."""

from fraudprep.cli import main

if __name__ == "__main__":
    main()
