from __future__ import annotations

import pytest

from fleetwright import cli
from fleetwright.functions.times import HOUR
from tests.support import at


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("backup_offload data --least-age 41h", "least_age", 41 * HOUR),
        ("probe_gaps data --run-time 2023-08-19T10:00", "run_time", at("10:00")),
        ("capped_batch data --cap 7", "cap", 7),
        ("metadata_retention data --run-time 2023-08-19 --dry-run", "dry_run", True),
        ("fleet_alert_table data --mentions a b", "mentions", ["a", "b"]),
    ],
)
def test_keyword_arguments_become_typed_options(arguments, option, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), option) == value
