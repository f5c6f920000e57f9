"""Named database connections, loaded from a TOML file::

    [primary]
    url = "jdbc:mysql://HOST/?permitMysqlScheme"
    user = "mirror"
    password = "${MIRROR_PASSWORD}"
    max_connections = 4

A value of the form ``${NAME}`` is read from that environment variable. Keys that are not
:class:`Database` fields are passed to the JDBC driver.
"""

from __future__ import annotations

import os
import re
import tomllib

from pyspark.sql import SparkSession

from fleetwright.sources.databases import Database, DatabaseTable
from fleetwright.sources.locations import Location

_LIMIT_OPTIONS = ("max_connections", "batch_size", "transaction_rows")


class Connections(dict[str, Database]):
    """The databases defined in a connections file, keyed by connection name."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Connections:
        """Parse a connections file without opening any connections."""
        connections = cls()
        for name, raw_options in tomllib.loads(
            Location(spark, path).read_text()
        ).items():
            options = {
                key: _expand_env_var(value) for key, value in raw_options.items()
            }
            limits = {
                key: int(options.pop(key)) for key in _LIMIT_OPTIONS if key in options
            }
            connections[name] = Database(spark, options.pop("url"), options, **limits)
        return connections

    def __missing__(self, name: str) -> Database:
        raise KeyError(f"there is no connection called {name!r}, only {sorted(self)}")

    def table(self, address: str) -> DatabaseTable:
        """Resolve a ``CONNECTION:TABLE`` address to a table."""
        name, separator, table = address.partition(":")
        if not separator:
            raise ValueError(f"expected CONNECTION:TABLE, got {address}")
        return DatabaseTable(self[name], table)


def _expand_env_var(value: object) -> str:
    text = str(value).lower() if isinstance(value, bool) else str(value)
    env_match = re.fullmatch(r"\$\{(\w+)\}", text)
    return os.environ[env_match[1]] if env_match else text
