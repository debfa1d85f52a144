"""Split a table into shards of nearly equal byte size using histogram sort. No Python runs on the executors.

Rows are ordered by a key. Each pass computes exact row and byte counts between candidate boundaries (probes)
across all partitions, then refines only the intervals where a splitter is still too far from its target. These
passes read three numbers per row. The full rows are shuffled once, by interval rather than by shard, and each
interval's first slot is derived from the counts. No task has to hold a whole shard, even with very few shards.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.llm.planning import unused_column_names
from evalframe.session import fixed_task_count
from evalframe.sources.scratch import materialise

# A position in the sort order: (key, tie-breaker).
Position = tuple[int, int]

_MIN_BIGINT = -(2**63)
_PROBES_PER_SPLITTER = 32
# An interval within both limits is always small enough for a single task.
_LIGHT_ROWS, _LIGHT_BYTES = 256, 2**24
_ID_BYTES = 8


class Interval(NamedTuple):
    """Statistics for the rows between two consecutive probes."""

    start: Position
    rows: int
    size: int
    largest: int
    min_key: int
    max_key: int
    min_tie: int
    max_tie: int

    def probes(self, count: int) -> set[Position]:
        """Return evenly spaced boundaries within the interval, or an empty set if all rows share one position."""
        if self.min_key < self.max_key:
            return {
                (key, _MIN_BIGINT)
                for key in _evenly_spaced_points(self.min_key, self.max_key, count)
            }
        return {
            (self.min_key, tie)
            for tie in _evenly_spaced_points(self.min_tie, self.max_tie, count)
        }


def _evenly_spaced_points(low: int, high: int, count: int) -> list[int]:
    return (
        [low + 1 + (high - low) * step // (count + 1) for step in range(1, count + 1)]
        if low < high
        else []
    )


def document_size(text_col: str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + _ID_BYTES


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Run ``assign_shards`` ordered by text hash, which mixes sources and keeps duplicate texts adjacent."""
    return assign_shards(
        docs,
        n_shards,
        document_size(),
        F.xxhash64("text"),
        F.xxhash64("doc_id"),
        tolerance,
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    tie_breaker: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the zero-based index within the shard), ordering by two integer columns.

    Each boundary deviates from an even byte split by at most ``tolerance`` times the shard size or half the largest
    row, whichever is greater. Rows with the same ``key`` stay together unless that bound requires a split or they
    are too many for one task. Only rows that also share a ``tie_breaker`` are guaranteed not to be split, and their
    slot order is unspecified.

    Null keys and tie-breakers sort first, and a null or negative size counts as 0. Shards may be empty if rows are
    few or very large, and empty input yields an empty result. All input columns are preserved, except that existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key, tie_breaker = (
        F.coalesce(column.cast("bigint"), F.lit(_MIN_BIGINT))
        for column in (key, tie_breaker)
    )
    size = F.greatest(size.cast("bigint"), F.lit(0))
    positions = materialise(
        df.select(key.alias("key"), tie_breaker.alias("tie"), size.alias("size"))
    )
    intervals = refine_histogram(positions, n_shards, tolerance)

    byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
    row_offsets = [0, *accumulate(interval.rows for interval in intervals)]
    bounds = [
        0,
        *(
            _nearest_boundary(byte_offsets, target)
            for target in _target_offsets(byte_offsets[-1], n_shards)
        ),
    ]
    shards = [bisect_right(bounds, index) - 1 for index in range(len(intervals))]
    first_slots = [
        row_offsets[index] - row_offsets[bounds[shard]]
        for index, shard in enumerate(shards)
    ]

    temp_cols = key_col, tie_col, interval_col = unused_column_names(
        df, "key", "tie", "interval"
    )
    bucketed = df.withColumns({key_col: key, tie_col: tie_breaker}).withColumn(
        interval_col,
        _interval_index([interval.start for interval in intervals], key_col, tie_col),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(interval_col).orderBy(key_col, tie_col))
        - 1
    )
    shard, first_slot = (
        F.get(_bigint_array_literal(values), interval_col)
        for values in (shards, first_slots)
    )
    return bucketed.withColumns(
        {"shard": shard.cast("int"), "slot": first_slot + row_index}
    ).drop(*temp_cols)


def refine_histogram(
    positions: DataFrame, n_shards: int, tolerance: float
) -> list[Interval]:
    """Refine the histogram until its boundaries include accurate splitters and each interval fits in one task.

    ``positions`` has the columns ``key``, ``tie`` and ``size``. The number of intervals scales with the shard and
    task counts, not the row count.
    """
    n_tasks = fixed_task_count(positions.sparkSession)
    intervals, probes = [], {(_MIN_BIGINT, _MIN_BIGINT)}
    while probes:
        intervals = _compute_histogram(
            positions, sorted(probes.union(interval.start for interval in intervals))
        )
        probe_counts = _probes_for_splitters(
            intervals, n_shards, tolerance
        ) + _probes_for_tasks(intervals, n_tasks)
        probes = {
            probe
            for index, count in probe_counts.items()
            for probe in intervals[index].probes(count)
        }
    return intervals


def _compute_histogram(
    positions: DataFrame, probes: Sequence[Position]
) -> list[Interval]:
    histogram = positions.groupBy(
        _interval_index(probes, "key", "tie").alias("number")
    ).agg(
        F.count("*"),
        F.sum("size"),
        F.max("size"),
        F.min("key"),
        F.max("key"),
        F.min("tie"),
        F.max("tie"),
    )
    return sorted(
        Interval(probes[index], *stats) for index, *stats in histogram.collect()
    )


def _probes_for_splitters(
    intervals: Sequence[Interval], n_shards: int, tolerance: float
) -> Counter:
    offsets = [0, *accumulate(interval.size for interval in intervals)]
    max_row_size = max((interval.largest for interval in intervals), default=0)
    probe_counts = Counter()
    for target in _target_offsets(offsets[-1], n_shards):
        error = abs(offsets[_nearest_boundary(offsets, target)] - target)
        if error > tolerance * offsets[-1] / n_shards:
            index = bisect_right(offsets, target) - 1
            if (
                intervals[index].min_key < intervals[index].max_key
                or error > max_row_size / 2
            ):
                probe_counts[index] += _PROBES_PER_SPLITTER
    return probe_counts


def _probes_for_tasks(intervals: Sequence[Interval], n_tasks: int) -> Counter:
    max_rows = max(_LIGHT_ROWS, sum(interval.rows for interval in intervals) // n_tasks)
    max_bytes = max(
        _LIGHT_BYTES, sum(interval.size for interval in intervals) // n_tasks
    )
    load_factors = [
        max(interval.rows // max_rows, interval.size // max_bytes)
        for interval in intervals
    ]
    return Counter({index: 4 * factor for index, factor in enumerate(load_factors)})


def _target_offsets(total_bytes: int, n_shards: int) -> list[float]:
    return [total_bytes * shard / n_shards for shard in range(1, n_shards)]


def _nearest_boundary(offsets: Sequence[int], target: float) -> int:
    upper = bisect_right(offsets, target)
    return (
        upper
        if upper < len(offsets)
        and offsets[upper] - target < target - offsets[upper - 1]
        else upper - 1
    )


def _interval_index(starts: Sequence[Position], key: str, tie: str) -> Column:
    """Binary search for the index of the last interval that starts at or before the row's position."""
    keys = _bigint_array_literal(start[0] for start in starts)
    ties = _bigint_array_literal(start[1] for start in starts)

    def advance(index: Column, step: Column) -> Column:
        next_key = F.get(keys, index + step)
        next_tie = F.get(ties, index + step)
        can_advance = (next_key < F.col(key)) | (
            (next_key == F.col(key)) & (next_tie <= F.col(tie))
        )
        return F.when(can_advance, index + step).otherwise(index)

    steps = _bigint_array_literal(
        1 << power for power in reversed(range(len(starts).bit_length()))
    )
    return F.aggregate(steps.cast("array<int>"), F.lit(0), advance)


def _bigint_array_literal(values: Iterable[int]) -> Column:
    # One string literal is much cheaper to build than a literal per value, and is constant-folded into an array.
    return F.split(F.lit(",".join(map(str, values)) or "0"), ",").cast("array<bigint>")
