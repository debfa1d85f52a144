"""Find the rows of an input table that are relevant to a batch, without a full table scan."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.operators.joins import join_skewed_groups

_BLOCK_BITS = 12
_RUN_BITS, _MAX_EXTENTS = 6, 2**16
_MAX_PUSHDOWN_RANGES = 32


def block_index(position_col: str) -> Column:
    """Return the block index of a position. Each run is divided into blocks of 4,096 cases or steps."""
    return F.shiftright(position_col, _BLOCK_BITS).alias("block")


class AffectedBlocks:
    """The (run, block) pairs that contain a batch's cases."""

    def __init__(self, batch_df: DataFrame) -> None:
        self._blocks = batch_df.select("run_id", block_index("idx"))
        bounds = [
            agg_fn(name) for name in ("run_id", "block") for agg_fn in (F.min, F.max)
        ]
        # Group consecutive runs into one extent, since runs started together receive rows at the same time.
        run_group = F.pmod(F.shiftright("run_id", _RUN_BITS), _MAX_EXTENTS)
        self._extents = sorted(
            extent
            for _, *extent in self._blocks.groupBy(run_group).agg(*bounds).collect()
        )

    def blocks(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in the affected blocks."""
        indexed_df = df.withColumn("block", block_index("idx"))
        return join_skewed_groups(
            indexed_df, self._blocks.distinct(), ["run_id", "block"], "left_semi"
        ).drop("block")

    def nearby(self) -> Column:
        """Build a range filter covering the affected blocks, for Parquet predicate pushdown.

        The ranges are split at the largest gaps between affected run IDs.
        """
        extents = self._extents
        indices_by_gap = sorted(
            range(1, len(extents)), key=lambda i: extents[i - 1][1] - extents[i][0]
        )
        split_points = sorted(
            {0, *indices_by_gap[: _MAX_PUSHDOWN_RANGES - 1], len(extents)}
        )
        predicates = [
            self._covering(*zip(*extents[start:end]))
            for start, end in zip(split_points, split_points[1:])
        ]
        return functools.reduce(operator.or_, predicates, F.lit(False))

    def _covering(
        self,
        min_run_ids: tuple,
        max_run_ids: tuple,
        min_blocks: tuple,
        max_blocks: tuple,
    ) -> Column:
        idx_bounds = (
            min(min_blocks) << _BLOCK_BITS,
            ((max(max_blocks) + 1) << _BLOCK_BITS) - 1,
        )
        return F.col("run_id").between(min(min_run_ids), max(max_run_ids)) & F.col(
            "idx"
        ).between(*idx_bounds)
