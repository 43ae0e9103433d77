"""Entry point for ``python -m spokeworks`` and ``spark-submit``."""

from spokeworks.cli import main

if __name__ == "__main__":
    main()
