import pytest

from tests.support import setting


@pytest.fixture
def many_partitions(spark):
    """Simulate a large input by disabling AQE partition coalescing and using tiny Arrow batches."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3),
    ):
        yield
