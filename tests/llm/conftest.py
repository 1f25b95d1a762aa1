import pytest

from stepfree.session import setting


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test DataFrames keep multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
