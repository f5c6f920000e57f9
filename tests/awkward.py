"""Small landed tables drawn at random from boundary values, nulls and damaged text.

Everything here is made up for the tests, including the deliberately corrupted command output.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwright.functions.times import HOUR
from fleetwright.sources import schemas
from tests.support import at

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "007",
    'a,"b"^;',
    "a\r\nb\\",
    "<é&🙂>",
    "plain",
]
BOUNDARY_TIMESTAMPS = [
    at(f"08-{day} {clock}")
    for day in ("01", "10", "13", "15", "16", "17", "18", "20")
    for clock in ("00:00", "07:00")
]


def write_tables(
    tables: Mapping[str, Sequence[dict]], data_dir: Path, part: int = 0
) -> str:
    """Add one file to the folder of each table. The session must have been started."""
    for name, rows in tables.items():
        folder = data_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
        # Written under a hidden name first, so that a running stream never sees half a file.
        pq.write_table(pa.Table.from_pylist(list(rows), schema), folder / ".arriving")
        (folder / ".arriving").rename(folder / f"part-{part}.parquet")
    return str(data_dir)
