"""Row numbers, prefix sums and top-N selection for groups of any size.

A window partitioned by group sorts each group in a single task. To avoid this, groups are split into ordered
blocks: per-block totals determine each block's offset, and the window runs within a block. Block assignment
depends only on the row's values, so row numbers are deterministic across task retries.

Grouping and ordering columns must not be null, except in ``top_n_per_group``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName

_SHUFFLE_BLOCK_ROWS = 2**14
_SALT_BUCKETS = 256


class SortOrder(NamedTuple):
    """A total order within a group, and the expressions that partition it into blocks.

    ``blocks`` are listed from coarse to fine. Their ascending order must be consistent with ``keys``.
    """

    keys: Sequence[ColumnOrName]
    blocks: Sequence[Column] = ()


def by_id(id_col: str) -> SortOrder:
    """Order by a bigint unique within its group. No window partition exceeds 2^24 rows, for any ID distribution."""
    # Non-nullable block expressions avoid inferred null filters, so both aggregation levels share one scan.
    return SortOrder(
        [id_col],
        [F.coalesce(F.shiftright(id_col, bits), F.lit(0)) for bits in (40, 16)],
    )


def by_position(position_col: str) -> SortOrder:
    """Order by a sequential 0-based index, which needs only one level of blocks."""
    return SortOrder([position_col], [F.shiftright(position_col, 16)])


def by_score(score: Column, tiebreaker: str) -> SortOrder:
    """Order by a score of roughly unit scale, then by an ID, which also splits long runs of ties into blocks."""
    return SortOrder(
        [score, tiebreaker],
        [F.rint(score * 1024), F.struct(score, F.shiftright(tiebreaker, 16))],
    )


def by_time(timestamp: str, tiebreaker: str) -> SortOrder:
    """Order by a timestamp in roughly hourly blocks, then by an ID, which also splits long runs of ties."""
    hour_block = F.shiftright(F.unix_micros(timestamp), 32)
    return SortOrder(
        [timestamp, tiebreaker],
        [hour_block, F.struct(timestamp, F.shiftright(tiebreaker, 16))],
    )


def shuffle_keys(seed: int, *key_cols: str) -> list[ColumnOrName]:
    """Return sort keys for a pseudorandom order determined only by the seed and key columns."""
    return [F.md5(F.concat_ws(":", F.lit(seed), *key_cols)), *key_cols]


def random_order(seed: int, *key_cols: str, n_rows: Column | int) -> SortOrder:
    """Order by ``shuffle_keys``, splitting a group of ``n_rows`` into even blocks of up to about 16,000 rows."""
    sort_keys = shuffle_keys(seed, *key_cols)
    n_blocks = F.floor(F.lit(n_rows) / _SHUFFLE_BLOCK_ROWS) + 1
    hash_fraction = (
        F.conv(F.substring(sort_keys[0], 1, 12), 16, 10).cast("double") / 16**12
    )
    return SortOrder(
        sort_keys, [F.coalesce(F.floor(hash_fraction * n_blocks), F.lit(0))]
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each weight with its exclusive prefix sum: the total over the group's preceding rows."""
    blocks = {f"_block{level}": block for level, block in enumerate(order.blocks)}
    weighted = df.withColumns({**blocks, **weights})
    return _compute_prefix_sums(
        weighted, list(group_cols), list(blocks), order.keys, list(weights)
    ).drop(*blocks)


def _compute_prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    block_cols: list[str],
    sort_keys: Sequence[ColumnOrName],
    sum_cols: list[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols, *block_cols)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sum_cols
    }
    if not block_cols:
        return df.withColumns(local_sums)
    offset_cols = {name: f"{name}_offset" for name in sum_cols}
    totals = df.groupBy(*group_cols, *block_cols).agg(
        *[F.sum(name).alias(offset_cols[name]) for name in sum_cols]
    )
    offsets = _compute_prefix_sums(
        totals, group_cols, block_cols[:-1], block_cols[-1:], list(offset_cols.values())
    )
    return (
        df.join(offsets, group_cols + block_cols)
        .withColumns(
            {name: local_sums[name] + F.col(offset_cols[name]) for name in sum_cols}
        )
        .drop(*offset_cols.values())
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group."""
    return with_prefix_sums(df, group_cols, order, {output_col: F.lit(1)})


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their 1-based rank. ``sort_keys`` must not produce ties.

    Rows are first ranked within buckets salted by input partition ID. Only each bucket's top rows reach the final
    ranking, which avoids sorting a whole group in one task. Spark drops most other rows before the shuffle.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*sort_keys)
            ),
        )
        return ranked.filter(F.col(rank_col) <= limit)

    top_per_bucket = rank_and_limit(
        df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS),
        *group_cols,
        "_lane",
    )
    return rank_and_limit(top_per_bucket.drop("_lane"), *group_cols)
