from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetwright.session import create_local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a shared Spark session in a time zone with DST, which must not affect results."""
    session = create_local_session(
        4,
        {
            # Retry a failed task once, to simulate task retries on a cluster.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
