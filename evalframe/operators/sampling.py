"""Deterministic sampling and shuffling based on the seed and row IDs, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import (
    top_n_per_group,
    number_rows,
    shuffle_keys,
    random_order,
)
from evalframe.settings import SAMPLE_SIZE, SEED
from evalframe.sources.scratch import materialise


def sample_exact(df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows from each dataset and number them as ``idx`` in sampling order.

    A dataset with at most ``size`` rows is kept in full and numbered in ``row_id`` order.
    """
    # Sample one extra row to detect whether the dataset exceeds the sample size without a full count.
    sampled = top_n_per_group(
        df, ["dataset_id"], shuffle_keys(seed, "row_id"), size + 1, "_draw"
    )
    window = Window.partitionBy("dataset_id")
    position = F.when(F.count("*").over(window) > size, F.col("_draw")).otherwise(
        F.row_number().over(window.orderBy("row_id"))
    )
    return (
        sampled.withColumn("idx", position.cast("bigint") - 1)
        .filter(F.col("idx") < size)
        .drop("_draw")
    )


def sample_stratified(
    df: DataFrame,
    size: int = 6,
    seed: int = SEED,
    stratum_key: Sequence[str] = ("dataset_id", "category"),
) -> DataFrame:
    """Sample ``size`` rows from each stratum, adding the 1-based ``draw`` number and the ``stratum_size``."""
    sizes = df.groupBy(*stratum_key).agg(F.count("*").alias("stratum_size"))
    return join_skewed_groups(
        top_n_per_group(df, stratum_key, shuffle_keys(seed, "row_id"), size, "draw"),
        sizes,
        stratum_key,
    )


def shuffle_rows(
    df: DataFrame, seed: int = SEED, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_position``, the row's 0-based position in a random permutation of its group or of all rows.

    Positions are computed on the key columns only. Any other columns are joined back afterwards.
    """
    key = [*group, "row_id"]
    ids = materialise(df.select(*key))
    if group:
        ids_to_number = join_skewed_groups(ids, ids.groupBy(*group).count(), group)
        n_rows = F.col("count")
    else:
        ids_to_number, n_rows = ids, ids.count()
    numbered = number_rows(
        ids_to_number,
        group,
        random_order(seed, "row_id", n_rows=n_rows),
        "row_position",
    ).drop("count")
    return numbered if set(df.columns) == set(key) else df.join(numbered, key)
