"""CLI entry point for ``python -m framelake`` and ``spark-submit``."""

from framelake.cli import main

if __name__ == "__main__":
    main()
