"""Parallel reads from and batched writes to relational databases, over JDBC."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from fleetwright.concurrency import run_concurrently
from fleetwright.operators.keyed import conform_to_schema
from fleetwright.sources.sql_syntax import SqlDialect
from fleetwright.sources.staging import StagedData, stage

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 1_000

Bound = int | datetime | None

_FETCH_SIZE = 10_000
_ALWAYS_TRUE_PREDICATE = "1 = 1"
_JDBC_CATALOG_CLASS = (
    "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
)


@dataclass(frozen=True)
class TableDefinition:
    """A table's columns, with their native database types, and its primary key."""

    columns: Mapping[str, str]
    primary_key: Sequence[str]


@dataclass(frozen=True)
class Database:
    """A caller-supplied database connection: a JDBC URL and options such as credentials.

    Each read or write opens at most ``max_connections`` concurrent connections. Inserts are sent in
    batches of ``batch_size`` rows, and rows with an integer key are committed in transactions of
    about ``transaction_rows`` rows.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = DEFAULT_BATCH_SIZE
    transaction_rows: int = 100_000

    def __post_init__(self) -> None:
        # Spark has no JDBC dialect for this scheme. MariaDB would parse its quoted identifiers as
        # string literals, so every row would contain the column names instead of the values.
        if self.url.lower().startswith("jdbc:mariadb:"):
            raise ValueError(
                "reach MariaDB as jdbc:mysql://HOST/DATABASE?permitMysqlScheme"
            )

    @property
    def syntax(self) -> SqlDialect:
        """The SQL dialect used to quote identifiers and format literals."""
        return SqlDialect.of(self.url)

    def table(self, *name: str) -> DatabaseTable:
        """Return a table by database or schema and table name, which may contain any characters."""
        return DatabaseTable(self, self.syntax.table(*name))

    def read(
        self, table: str, key: str | None = None, where: str = _ALWAYS_TRUE_PREDICATE
    ) -> DataFrame:
        """Read the rows matching the SQL predicate ``where``, partitioned by ``key`` if given.

        The key may be a numeric, string or temporal column, and should be indexed. The database
        computes range boundaries with equal row counts, so outliers do not skew the partitions. The
        first and last ranges are open-ended, so rows inserted later are not missed, and null keys
        are included. Filters and projections on the result are pushed down to the database.
        """
        ranges = (
            [_ALWAYS_TRUE_PREDICATE]
            if key is None
            else self._even_ranges(table, key, where)
        )
        predicates = [f"({where}) AND {condition}" for condition in ranges]
        properties = self._settings()
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def lowest(self, table: str, key: str, count: int, condition: Column) -> DataFrame:
        """Return the ``count`` matching rows with the lowest keys, using top-N pushdown."""
        name = SqlDialect(quote="`").quoted(self._catalog, *self.syntax.parts(table))
        top_n_df = (
            self.spark.table(name).filter(condition).orderBy(key).limit(count + 1)
        )
        # Some dialects push down the sort but drop the limit. This second limit then ends the scan.
        return top_n_df.coalesce(1).limit(count)

    def declaration(self, table: str) -> TableDefinition:
        """Read a table's column definitions and primary key from JDBC metadata."""
        *qualifiers, name = self.syntax.parts(table)
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            )
            metadata = result.getMetaData()
            ordinals = range(1, metadata.getColumnCount() + 1)
            columns = {
                metadata.getColumnName(n): _get_column_type_ddl(metadata, n)
                for n in ordinals
            }
            db_metadata = connection.getMetaData()
            schema = qualifiers[-1] if qualifiers else None
            # MariaDB exposes as a catalog what most databases call a schema.
            namespace = (
                (None, schema)
                if db_metadata.supportsSchemasInDataManipulation()
                else (schema, None)
            )
            keys = db_metadata.getPrimaryKeys(*namespace, name)
            key_positions = {}
            while keys.next():
                key_positions[keys.getString("COLUMN_NAME")] = keys.getInt("KEY_SEQ")
        return TableDefinition(columns, sorted(key_positions, key=key_positions.get))

    def declare(self, table: str, definition: TableDefinition) -> None:
        """Create an empty table from a table definition."""
        clauses = [
            f"{self._quoted([name])} {ddl}" for name, ddl in definition.columns.items()
        ]
        if definition.primary_key:
            clauses.append(f"PRIMARY KEY ({self._quoted(definition.primary_key)})")
        self.execute(f"CREATE TABLE {table} ({', '.join(clauses)})")

    def connection_error(self) -> str | None:
        """Try to connect and return the error message, or ``None`` on success."""
        try:
            self._connect().close()
        except Py4JJavaError as error:
            return error.java_exception.getMessage() or error.java_exception.toString()
        except PySparkException as error:
            return str(error)
        return None

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if self._dialect().isObjectNotFoundException(error.java_exception):
                    return False
                raise
        return True

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.executeUpdate(sql)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def create(self, df: DataFrame, table: str) -> None:
        """Create a table from ``df`` atomically, failing if it already exists.

        The rows are loaded into a staging table, which is renamed once its row count is verified.
        An interruption therefore leaves either the complete table or no table.
        """
        with stage(df) as batch, self._staged(batch, df, table) as staging_table:
            self.execute(self.syntax.renaming(staging_table, table))

    def append(
        self,
        df: DataFrame,
        table: str,
        columns: Sequence[str],
        unless_key_exists: str | None = None,
        key: str | None = None,
    ) -> int:
        """Insert ``columns`` of ``df`` into an existing table by name and return the row count.

        With ``unless_key_exists``, rows whose key is already in the table are skipped, so reruns
        are idempotent. Transactions are split by ranges of ``key``, which defaults to that column.
        """
        if unless_key_exists is not None:
            existing_keys_df = self.read(table, unless_key_exists).select(
                unless_key_exists
            )
            df = df.join(existing_keys_df, unless_key_exists, "left_anti")
        return self._insert(
            df.select(*columns), table, key or unless_key_exists, replacing=False
        )

    def upsert(self, df: DataFrame, table: str, key: str) -> None:
        """Upsert ``df`` into an existing table, replacing the rows that match on ``key``."""
        self._insert(df, table, key, replacing=True)

    def _insert(
        self, df: DataFrame, table: str, key: str | None, replacing: bool
    ) -> int:
        """Insert ``df`` via a staging table, in ranges of ``key``, and return the row count.

        Each range is one transaction, so a row's delete and re-insert commit atomically.
        """
        target_names = {name.lower(): name for name in self.read(table).columns}
        missing_columns = [
            name for name in df.columns if name.lower() not in target_names
        ]
        if missing_columns:
            raise ValueError(f"table {table} lacks the columns {missing_columns}")
        df = df.toDF(*[target_names[name.lower()] for name in df.columns])

        columns, key = self._quoted(df.columns), key and target_names[key.lower()]

        def insert_range(staging_table: str, condition: str) -> None:
            from_clause = f"FROM {staging_table} WHERE {condition}"
            statements = [
                f"INSERT INTO {table} ({columns}) SELECT {columns} {from_clause}"
            ]
            if replacing:
                is_staged = f"{self._quoted([key])} IN (SELECT {self._quoted([key])} {from_clause})"
                statements.insert(
                    0, f"DELETE FROM {table} WHERE {condition} AND {is_staged}"
                )
            self.execute(*statements)

        with stage(df) as batch:
            if not batch.count:
                return 0
            with self._staged(batch, df, table) as staging_table:
                if key is not None:
                    index = f"staged_{uuid.uuid4().hex[:12]}"
                    self.execute(
                        f"CREATE INDEX {index} ON {staging_table} ({self._quoted([key])})"
                    )
                for condition in self._key_ranges(batch, key):
                    insert_range(staging_table, condition)
        return batch.count

    @contextmanager
    def _staged(
        self, batch: StagedData, template_df: DataFrame, target: str
    ) -> Iterator[str]:
        """Load a staging table in the target's schema in parallel; drop it on exit unless renamed.

        A task that fails after committing is retried and inserts duplicate rows. The row count
        check detects this before the target is modified.
        """
        name = self.syntax.fold(f"staged_{uuid.uuid4().hex[:12]}")
        staging_table = self.syntax.quoted(*self.syntax.parts(target)[:-1], name)
        try:
            self._write(template_df.limit(0), staging_table, "errorifexists")
            self._write(batch.rows, staging_table, "append")
            loaded_count = int(
                self._first_text(f"SELECT COUNT(*) FROM {staging_table}")
            )
            if loaded_count != batch.count:
                raise RuntimeError(
                    f"loaded {loaded_count} of {batch.count} rows; {target} is unchanged"
                )
            yield staging_table
        finally:
            if self.has_table(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def _key_ranges(self, batch: StagedData, key: str | None) -> list[str]:
        """Build one SQL predicate per transaction. Only batches with an integer key are split."""
        num_ranges = math.ceil(batch.count / self.transaction_rows)
        if (
            num_ranges == 1
            or not key
            or not isinstance(batch.rows.schema[key].dataType, IntegralType)
        ):
            return [_ALWAYS_TRUE_PREDICATE]
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        bounds = batch.rows.agg(
            F.percentile_approx(key, quantiles, 10 * num_ranges)
        ).first()[0]
        return _build_range_predicates(self._quoted([key]), sorted(set(bounds or ())))

    def _even_ranges(self, table: str, key: str, where: str) -> list[str]:
        """Build SQL predicates that partition the rows evenly across connections.

        Each boundary is found by an offset from the previous one, in the database's sort order.
        The keys are therefore scanned once, and only the boundaries are fetched.
        """
        key_field = {column.name.lower(): column for column in self.read(table).schema}[
            key.lower()
        ]
        quoted_key = self._quoted([key_field.name])
        bounds = []
        from_clause = f"FROM {table} WHERE ({where}) AND {quoted_key}"
        row_count = int(self._first_text(f"SELECT COUNT(*) {from_clause} IS NOT NULL"))
        num_partitions = min(self.max_connections, row_count)
        for i in range(1, num_partitions):
            key_filter = f"> {bounds[-1]}" if bounds else "IS NOT NULL"
            stride = (
                row_count * i // num_partitions - row_count * (i - 1) // num_partitions
            )
            offset = self.syntax.one_row_after.format(stride - 1)
            bound = self._first_text(
                f"SELECT {quoted_key} {from_clause} {key_filter} ORDER BY {quoted_key} {offset}"
            )
            if bound is None:
                break
            is_numeric = isinstance(key_field.dataType, NumericType)
            bounds.append(bound if is_numeric else self.syntax.literal(bound))
        return _build_range_predicates(quoted_key, bounds)

    @cached_property
    def _catalog(self) -> str:
        """Register a Spark JDBC catalog and return its name; top-N pushdown requires one."""
        name = f"database_{uuid.uuid4().hex[:12]}"
        options = self._settings() | {"numPartitions": "1"}
        conf = {
            f"spark.sql.catalog.{name}.{key}": value for key, value in options.items()
        }
        conf[f"spark.sql.catalog.{name}"] = _JDBC_CATALOG_CLASS
        for key, value in conf.items():
            self.spark.conf.set(key, value)
        try:
            # The session caches a catalog on first use, so credentials need not stay in the config.
            self.spark.catalog.tableExists(f"{name}.absent")
        finally:
            for key in conf:
                self.spark.conf.unset(key)
        return name

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        parameters = jvm.PythonUtils.toScalaMap(
            self._settings() | {"dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            parameters
        )
        return self._dialect().createConnectionFactory(options).apply(-1)

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, names: Sequence[str]) -> str:
        return ", ".join(map(self.syntax.quoted, names))

    def _first_text(self, query: str) -> str | None:
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getString(1) if result.next() else None

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._settings(), dbtable=table).mode(
            mode
        ).save()

    def _settings(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_FETCH_SIZE),
            **self.options,
            "url": self.url,
            "numPartitions": str(self.max_connections),
            "batchsize": str(self.batch_size),
        }


@dataclass(frozen=True)
class DatabaseTable:
    """A database table used as a job's source or target, or as a mirror's control table."""

    database: Database
    name: str

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.database.has_table(self.name)

    def create(self, df: DataFrame) -> bool:
        """Create the table from ``df`` if it does not exist, and return whether it was created."""
        is_missing = not self.exists()
        if is_missing:
            self.database.create(df, self.name)
        return is_missing

    def read(self, key: str | None = None) -> DataFrame:
        """Read the table, range-partitioned by ``key`` if given."""
        return self.database.read(self.name, key)

    def covering(self, column: str, start: Bound, end: Bound) -> DataFrame:
        """Read rows with ``column`` from ``start`` to ``end`` inclusive, partitioned by it."""
        bounds = [
            *self._compared(">=", {column: start}),
            *self._compared("<=", {column: end}),
        ]
        return self.database.read(
            self.name, column, " AND ".join(bounds) or _ALWAYS_TRUE_PREDICATE
        )

    def beyond(self, key: str, watermarks: Mapping[str, Bound]) -> DataFrame:
        """Read rows where any column exceeds its non-null watermark, partitioned by ``key``."""
        predicate = " OR ".join(self._compared(">", watermarks))
        return self.database.read(
            self.name, key, predicate or f"NOT ({_ALWAYS_TRUE_PREDICATE})"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast ``df`` to the table's schema; the column names must match."""
        return conform_to_schema(df, self.database.read(self.name).schema, self.name)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table; ``keys`` must contain exactly one column."""
        (key,) = keys
        self.database.upsert(df, self.name, key)

    def _compared(self, operator: str, values: Mapping[str, Bound]) -> list[str]:
        dialect = self.database.syntax
        return [
            f"{dialect.quoted(column)} {operator} {dialect.literal(value)}"
            for column, value in values.items()
            if value is not None
        ]


@dataclass(frozen=True)
class FleetReadResult:
    """The table read from each reachable server, and the error for each unreachable one."""

    tables: dict[str, DataFrame]
    failures: dict[str, str]


def read_from_servers(
    servers: Mapping[str, Database], table: str, key: str | None = None
) -> FleetReadResult:
    """Read the same table once from every server concurrently, and stage the results.

    A server that is unreachable, or becomes so during the read, is logged and skipped. Any other
    error, such as a missing table, is raised.
    """

    def read_server(name: str) -> DataFrame | str:
        try:
            return stage(servers[name].read(table, key)).rows
        except (Py4JJavaError, PySparkException):
            if (reason := servers[name].connection_error()) is None:
                raise
            log.warning("cannot read %s on %s: %s", table, name, reason)
            return reason

    result = FleetReadResult({}, {})
    if servers:
        spark = next(iter(servers.values())).spark
        outcomes = run_concurrently(
            spark, [partial(read_server, name) for name in servers]
        )
        for name, outcome in zip(servers, outcomes, strict=True):
            (result.failures if isinstance(outcome, str) else result.tables)[
                name
            ] = outcome
    return result


def _build_range_predicates(key: str, bounds: Sequence[object]) -> list[str]:
    """Build non-overlapping SQL predicates that cover every row, given ascending boundaries."""
    if not bounds:
        return [_ALWAYS_TRUE_PREDICATE]
    return [
        f"({key} <= {bounds[0]} OR {key} IS NULL)",
        *[f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)],
        f"{key} > {bounds[-1]}",
    ]


def _get_column_type_ddl(metadata: JavaObject, ordinal: int) -> str:
    """Return the DDL type of a result set column, including its size and nullability."""
    sql_type = metadata.getColumnTypeName(ordinal).upper()
    scale = metadata.getScale(ordinal)
    if sql_type in ("CHAR", "VARCHAR", "BINARY", "VARBINARY"):
        sql_type += f"({metadata.getPrecision(ordinal)})"
    elif sql_type in ("DECIMAL", "NUMERIC"):
        sql_type += f"({metadata.getPrecision(ordinal)},{scale})"
    elif sql_type in ("DATETIME", "TIMESTAMP", "TIME") and 0 < scale <= 6:
        sql_type += f"({scale})"
    return sql_type if metadata.isNullable(ordinal) else f"{sql_type} NOT NULL"
