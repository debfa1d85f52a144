"""Query planning helpers shared by the operators."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from evalframe.session import fixed_task_count
from evalframe.sources.scratch import materialise

T = TypeVar("T")

_BROADCAST_BYTES, _ROW_OVERHEAD = 2**24, 64
_SAMPLING_BUCKETS = 2**53
_SALTED_FROM, _MAX_SALTED_KEYS = 1024, 2**16


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker and caches the result."""
    # Workers reuse broadcast values across tasks, so anything stored in this dict persists too.
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def materialise_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if its estimated size is small enough."""
    materialised = materialise(df)
    size_bytes = materialised.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD)
    ).first()[0]
    return (
        F.broadcast(materialised)
        if (size_bytes or 0) <= _BROADCAST_BYTES
        else materialised
    )


def bounded_sample(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` of the ``n_rows`` rows by content hash. Return all rows if ``n_rows <= limit``."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLING_BUCKETS))
    # Pre-filter so that each partition doesn't send its own ``limit`` rows to the final merge.
    return (
        df.filter(bucket / _SAMPLING_BUCKETS < 2 * limit / max(n_rows, 1))
        .orderBy(bucket)
        .limit(limit)
    )


def salt_groups(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    limit: int,
    hash_col: str,
    salt_col: str,
) -> DataFrame:
    """Add ``salt_col``, which hashes ``hash_col`` to split each group into buckets of up to about ``limit`` weight."""
    skewed_groups = (
        df.groupBy(*keys)
        .agg(F.ceil(F.sum(weight) / limit).alias(salt_col))
        .filter(F.col(salt_col) > 1)
    )
    joined = df.join(materialise_lookup_table(skewed_groups), list(keys), "left")
    return joined.withColumn(
        salt_col,
        F.pmod(F.xxhash64(F.lit(salt_col), hash_col), F.coalesce(salt_col, F.lit(1))),
    )


def salted_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to a materialised lookup table that has one row per key, with the key's row count in ``copies``.

    Hot keys are salted. Each accounts for at least a fixed fraction of all rows, so the broadcast list of hot keys
    has at most 65,536 entries.
    """
    n_rows = lookup.agg(F.sum("copies")).first()[0] or 0
    rows_per_salt = max(_SALTED_FROM, n_rows // _MAX_SALTED_KEYS + 1)
    lookup_key, lookup_salt, salt, n_salts = unused_column_names(
        df, "own_key", "own_salt", "salt", "n_salts"
    )
    salt_counts = lookup.withColumn(
        n_salts, F.ceil(F.col("copies") / rows_per_salt)
    ).withColumnRenamed(key, lookup_key)
    hot_keys = F.broadcast(
        salt_counts.filter(F.col(n_salts) > 1).select(lookup_key, n_salts)
    )
    keys_match = F.col(key) == F.col(lookup_key)
    # Every salt joins to the same values, so salting by partition id is safe. It also spreads identical rows.
    salt_expr = F.pmod(F.spark_partition_id(), F.coalesce(n_salts, F.lit(1)))
    salted = (
        df.join(hot_keys, keys_match, "left")
        .withColumn(salt, salt_expr)
        .drop(lookup_key, n_salts)
    )
    replicated = salt_counts.withColumn(
        lookup_salt, F.explode(F.sequence(F.lit(0), F.col(n_salts) - 1))
    )
    joined = salted.join(
        replicated.drop("copies", n_salts),
        keys_match & (F.col(salt) == F.col(lookup_salt)),
    )
    return joined.drop(lookup_key, lookup_salt, salt)


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by a zero-based integer column, assigning groups to tasks round-robin to avoid hash partitioning skew."""
    return df.repartitionById(fixed_task_count(df.sparkSession), group_col).groupBy(
        group_col
    )


def unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that don't collide with the columns of ``df``."""
    existing, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing for name in names):
        prefix += "_"
    return [prefix + name for name in names]
