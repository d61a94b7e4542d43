"""CLI entry point for ``python -m partcast`` and ``spark-submit partcast/__main__.py``."""

from partcast.cli import main

if __name__ == "__main__":
    main()
