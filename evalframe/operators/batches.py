"""Run expensive processing in batches, so that a restart only recomputes uncommitted work."""

import math
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.operators.joins import join_skewed_groups
from evalframe.session import fixed_task_count
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.scratch import materialise

RESULTS = "results"

_ROWS_PER_TASK = 10_000


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key into a fixed number of partitions, for rows that are small but expensive to process.

    Spark would otherwise coalesce partitions by byte size. Partitioning on the key's hash also stops the
    optimiser from eliminating this shuffle after an earlier one on the same key.
    """
    return df.repartition(fixed_task_count(df.sparkSession), F.xxhash64(*key))


def is_well_partitioned(batch: DataFrame, n_tasks: int) -> bool:
    """Return whether a materialised batch needs more tasks than there are cores and has roughly balanced partitions."""
    n_cores = batch.sparkSession.sparkContext.defaultParallelism
    if n_tasks <= n_cores:
        return False
    total_rows, max_partition_rows = (
        batch.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return max_partition_rows * n_cores <= 2 * total_rows


def may_have_duplicates(stored: DataFrame, key: Sequence[str]) -> bool:
    """Check for duplicate keys. Only hashes are shuffled, so a rare hash collision can cause a false positive."""
    return not stored.groupBy(F.xxhash64(*key)).count().filter("count > 1").isEmpty()


def key_digest(key: Sequence[str]) -> Column:
    """Return a 16-byte hash to shuffle in place of a long key."""
    return F.unhex(
        F.md5(F.to_json(F.array(*[F.col(name).cast("string") for name in key])))
    )


def split_batches(
    df: DataFrame, key: Sequence[str], n_batches: int
) -> Iterator[DataFrame]:
    """Split rows into ``n_batches`` batches by key hash, evaluating the input only once."""
    if n_batches == 1:
        yield df
        return
    staged = materialise(
        df.withColumn("batch", F.pmod(F.xxhash64(*key), n_batches)), "batch"
    )
    for batch_id in range(n_batches):
        yield staged.filter(F.col("batch") == batch_id).drop("batch")


def bounded_batches(
    stored: DataFrame, key: Sequence[str], batch_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """Split materialised rows by key range into batches of at most ``batch_rows``, yielding each with its row count.

    Rows with the same key are interchangeable: they go to the same batch, and duplicates may be dropped. Rows are
    sorted into files of bounded size, and each batch reads only its own files, regardless of the number of batches.
    """
    file_rows = _max_rows_per_file(batch_rows)
    if (n_rows := stored.count()) <= batch_rows:
        yield from [(stored, n_rows)] if n_rows else []
        return
    # Range partitioning co-locates duplicates, so one shuffle covers both deduplication and sorting.
    sorted_df = (
        stored.repartitionByRange(*key)
        .dropDuplicates(list(key))
        .sortWithinPartitions(*key)
    )
    yield from _group_files_into_batches(
        materialise(sorted_df, file_rows=file_rows), key, batch_rows
    )


def _max_rows_per_file(batch_rows: int) -> int:
    if batch_rows < 1:
        raise ValueError("a batch must hold at least one row")
    return min(batch_rows, _ROWS_PER_TASK)


def _group_files_into_batches(
    stored: DataFrame, key: Sequence[str], batch_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """Group files of at most ``batch_rows`` rows into batches, ordered by each file's minimum key."""
    reader = stored.sparkSession.read.schema(stored.schema)
    file_stats = (
        stored.groupBy("_metadata.file_path")
        .agg(F.min(F.struct(*key)), F.count("*"))
        .collect()
    )
    paths, batch_size = [], 0
    for file_uri, _, n_rows in sorted(file_stats, key=lambda row: row[1]):
        if batch_size + n_rows > batch_rows:
            yield reader.parquet(*paths), batch_size
            paths, batch_size = [], 0
        paths = [*paths, unquote(file_uri)]
        batch_size = batch_size + n_rows
    if paths:
        yield reader.parquet(*paths), batch_size


def process_incrementally(
    items: DataFrame,
    process_batch: Callable[[DataFrame, int], DataFrame],
    log: IndexedLog,
    batch_rows: int,
    filter_reusable: Callable[[DataFrame], DataFrame] = lambda stored: stored,
    on_commit: Callable[[DataFrame], None] | None = None,
    in_ranges: bool = True,
) -> DataFrame:
    """Return one result per item key, either ``reused`` from the log or computed by ``process_batch`` and appended.

    ``process_batch`` receives a batch of at most ``batch_rows`` rows and the number of tasks to use. Items with the
    same key go to the same batch. ``items`` is evaluated once. ``filter_reusable`` selects the cached results that
    may be reused. ``on_commit`` is called with each batch's committed results and may raise to abort processing.

    With ``in_ranges``, batches cover key ranges, so later lookups of a few keys can skip most commits. Without it,
    items that have no duplicate keys are batched by their existing file layout, which avoids a shuffle.
    """
    key = list(log.key)
    file_rows = _max_rows_per_file(batch_rows)
    pending = materialise(items, file_rows=file_rows)
    stored = log.read([])
    if candidate_commits := log.commits_for(pending):
        pending, stored = _split_pending_and_cached(
            pending, filter_reusable(log.read(candidate_commits)), key, file_rows
        )
    skip_shuffle = (
        not in_ranges
        and pending.count() > batch_rows
        and not may_have_duplicates(pending, key)
    )
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    commits = []
    for batch, batch_size in (
        _group_files_into_batches if skip_shuffle else bounded_batches
    )(pending, key, batch_rows):
        n_tasks = min(batch_size, max(n_cores, math.ceil(batch_size / _ROWS_PER_TASK)))
        commits.append(
            log.append(
                process_batch(batch, n_tasks), after=commits[-1] if commits else None
            )
        )
        if on_commit:
            on_commit(log.read(commits[-1:]))
    return (
        log.read(commits)
        .withColumn("reused", F.lit(False))
        .unionByName(stored.withColumn("reused", F.lit(True)))
    )


def _split_pending_and_cached(
    items: DataFrame, stored: DataFrame, key: list[str], file_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items with no cached result, and the cached results for the remaining items.

    Keys are compared first. If all of a side's rows are kept or all are dropped, its join is skipped to avoid
    shuffling its text columns.
    """
    digest = key_digest(key).alias("_key")
    is_requested = F.col("wanted")
    is_cached = F.col("known")
    tagged_keys = items.select(digest, F.lit(True).alias("is_item")).union(
        stored.select(digest, F.lit(False))
    )
    keys = tagged_keys.groupBy("_key").agg(
        F.max("is_item").alias("wanted"), (~F.min("is_item")).alias("known")
    )
    keys = materialise(
        keys.withColumn("_key", F.when(is_requested != is_cached, F.col("_key")))
    )
    n_pending, n_reused, n_unrequested = keys.agg(
        *map(F.count_if, (~is_cached, is_requested & is_cached, ~is_requested))
    ).first()

    def filter_by_keys(df: DataFrame, condition: Column, how: str) -> DataFrame:
        return join_skewed_groups(
            df.select("*", digest), keys.filter(condition).select("_key"), ["_key"], how
        ).drop("_key")

    if not n_reused:
        return items, stored.limit(0)
    pending = (
        materialise(filter_by_keys(items, ~is_cached, "left_semi"), file_rows=file_rows)
        if n_pending
        else items.limit(0)
    )
    return pending, (
        filter_by_keys(stored, ~is_requested, "left_anti") if n_unrequested else stored
    )
