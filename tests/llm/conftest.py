import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def many_tasks(spark: SparkSession):
    """Mimic large inputs for one test: 16 shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
