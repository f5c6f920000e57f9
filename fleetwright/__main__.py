"""CLI entry point for ``python -m fleetwright`` and ``spark-submit``."""

from fleetwright.cli import main

if __name__ == "__main__":
    main()
