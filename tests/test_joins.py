from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetwright.operators.joins import Salting
from tests.support import collect_rows


def count_shuffles(plan) -> int:
    """Count the Exchange nodes in a physical plan, excluding those inside cached relations."""
    children = plan.children()
    child_shuffles = sum(
        count_shuffles(children.apply(i)) for i in range(children.size())
    )
    return child_shuffles + (plan.nodeName() == "Exchange")


@pytest.mark.parametrize("piece_rows", [50, 10_000], ids=["salted", "plain"])
def test_repeated_joins_do_not_reshuffle_cached_side(spark, piece_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(900).withColumn("key", F.greatest("id", F.lit(300)))
    salting = Salting.measure(df, ["key"], piece_rows)
    assert bool(salting.pieces) == (piece_rows < 300)

    with salting.held_for_joins(df, ["key"], tasks=3) as join_with:
        for step in (2, 3):
            lookup_df = session.range(0, 900, step).toDF("key")
            joined_df = join_with(lookup_df)
            assert (
                count_shuffles(
                    joined_df._jdf.queryExecution().executedPlan().initialPlan()
                )
                == 1
            )
            assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key"))
