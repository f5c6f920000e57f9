from __future__ import annotations

from contextlib import closing

import pytest
from pyspark.sql import DataFrame

from fleetwright.operators.joins import SeenKeys
from fleetwright.sources.staging import stage
from tests.support import collect_values


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("loose", [0, 40])
def test_lookup_shuffles_only_new_rows_and_uncompacted_keys(spark, loose):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def make_keys_df(start: int, count: int) -> DataFrame:
        return stage(
            session.range(start, start + count).selectExpr("id % 3 AS a", "id AS b")
        ).rows

    with closing(SeenKeys(["a", "b"], most_loose=100)) as seen_keys:
        for start, count in [
            (0, 60),
            (60, 940),
            (1_000, 1_000),
            (2_000, 1_000),
            (3_000, loose),
        ]:
            seen_keys.add(make_keys_df(start, count), count)
        unseen_df = seen_keys.unseen(make_keys_df(2_950, 100))
        assert count_shuffled_rows(unseen_df) == 100 + loose
        assert collect_values(unseen_df, "b") == list(range(3_000 + loose, 3_050))
