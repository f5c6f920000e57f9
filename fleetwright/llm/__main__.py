"""CLI entry point for running a corpus query with ``python -m fleetwright.llm``."""

from fleetwright.cli import main
from fleetwright.llm import queries
from fleetwright.registry import discover_queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
