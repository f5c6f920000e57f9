from __future__ import annotations

import json
import uuid
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from fleetwright.plans.movement import exports, steps
from fleetwright.sources.formats import make_file_format
from fleetwright.sources.landing import literal_table
from tests.awkward import write_tables
from tests.support import collect_rows


def make_fake_document_source() -> type[DataSource]:
    """Return a fake document database connector that resolves its collection from options."""

    class Collection(DataSourceReader, DataSourceWriter):
        def __init__(self, options, columns):
            self.folder = Path(options["database"], options["collection"])
            self.columns = columns

        def read(self, partition):
            for file in self.folder.glob("*.json"):
                yield tuple(json.loads(file.read_text())[name] for name in self.columns)

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            for row in iterator:
                (self.folder / f"{uuid.uuid4().hex}.json").write_text(
                    json.dumps(row.asDict())
                )
            return WriterCommitMessage()

    class ToyStore(DataSource):
        def reader(self, schema):
            return Collection(self.options, schema.names)

        def writer(self, schema, overwrite):
            return Collection(self.options, schema.names)

    return ToyStore


def test_document_load_via_connector_restarts_without_duplicates(spark, tmp_path):
    spark.dataSource.register(make_fake_document_source())
    store = make_file_format(
        "ToyStore", {"database": str(tmp_path), "collection": "notes"}
    )
    df = literal_table(spark, [(1, "a"), (2, None), (3, "")], "id bigint, note string")

    exports.load_documents(df, "id", 2, 2, None, writer=store)
    collection = exports.load_documents(df, "id", None, None, None, writer=store)

    assert collect_rows(exports.read_documents(collection, "id")) == collect_rows(df)
    documents = [json.loads(file.read_text()) for file in tmp_path.glob("notes/*.json")]
    assert len(documents) == 3 and {"_id": 2, "note": None} in documents


def test_key_ranges_start_at_min_id(spark, tmp_path):
    payments = [{"id": key} for key in (-8, -7, 2, 3, 12, 13, 20)]
    data_dir = write_tables({"payments": payments}, tmp_path)
    ranges_df = steps.key_range_load(spark, data_dir, min_id=-7, max_id=20, step=10)
    assert collect_rows(ranges_df) == [(0, 2, -7, 2), (1, 2, 3, 12), (2, 1, 13, 13)]
    large_offset_df = exports.with_key_range(
        spark.range(2**63 - 2, 2**63 - 1), "id", 10, origin=-(2**63)
    )
    assert large_offset_df.first().range_no == (2**64 - 2) // 10
