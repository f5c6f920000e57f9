from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from fleetwright.plans.metadata import dependencies, lineage, queries
from tests.support import make_landed_df, collect_rows


@pytest.fixture
def jobs(spark):
    """Return a job definition factory taking ``name="inputs>outputs"``, one letter per dataset."""

    def build(**job_specs: str):
        rows = [
            {"job_id": name}
            | {
                side: [
                    {"urn": None if dataset == "?" else dataset} for dataset in datasets
                ]
                for side, datasets in zip(
                    ("inlets", "outlets"), spec.split(">"), strict=True
                )
            }
            for name, spec in job_specs.items()
        ]
        return make_landed_df(spark, "job_defs", rows)

    return build


def test_reemitting_job_replaces_its_lineage_edges(jobs, tmp_path):
    lineage.emit_lineage(jobs(moved="a>b", emptied="b>c", absent="c>d"), str(tmp_path))
    report = lineage.emit_lineage(jobs(moved="xx?>x", emptied="b>"), str(tmp_path))
    assert collect_rows(report.edges.read()) == [
        ("absent", "c", "d"),
        ("moved", "x", "x"),
    ]
    assert collect_rows(report.dropped, "job_id", "side", "position") == [
        ("moved", "inlets", 3)
    ]


def test_build_order_avoids_writer_reader_cross_join_on_hot_dataset(jobs):
    job_specs = {f"writer{i}": ">h" for i in range(5_000)}
    job_specs |= {f"reader{i}": "h>i" for i in range(5_000)}
    job_specs |= {
        "updater": "i>i",
        "after": "i>",
        "rival1": "z>z",
        "rival2": "z>z",
        "starved": "zh>",
    }

    build_order = dependencies.compute_build_order(jobs(**job_specs)).collect()

    assert Counter(
        (job.rstrip("0123456789"), status, level) for job, status, level in build_order
    ) == {
        ("writer", "ordered", 0): 5_000,
        ("reader", "ordered", 1): 5_000,
        ("updater", "ordered", 2): 1,
        ("after", "ordered", 3): 1,
        ("rival", "in_cycle", None): 2,
        ("starved", "behind_cycle", None): 1,
    }
