"""A range-partitioned table with one current row per key, where an upsert reads and rewrites only affected buckets.

Each bucket covers one key range, and a manifest lists each bucket's Parquet folders. An upsert appends a folder to
every bucket that it has rows for. A bucket with too many folders is compacted, and one with too many rows is split.
This bounds the bucket size, so the cost of a batch doesn't depend on the size of the table.

Each commit records the buckets that it changed, plus a periodic snapshot of the full manifest. Nothing is deleted.
"""

import json
import math
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evalframe.functions import ColumnOrName
from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.folders import read_text, write_text
from evalframe.sources.key_ranges import Key, find_range_index
from evalframe.sources.keyed_table import PRECEDENCE, deduplicate_by_precedence
from evalframe.sources.store import Commit, Store

BUCKET_ROWS = 2**16

_MAX_FOLDERS = 8
_WHOLE_DIRECTORY_EVERY = 32
_MANIFEST_FILE = "directory.json"


class _Folder(NamedTuple):
    path: str
    n_rows: int


# Maps each bucket's lower bound to its folders, oldest first. The first bucket's lower bound is ``()``.
_Manifest = dict[Key, list[_Folder]]


class _State(NamedTuple):
    commit: Commit | None
    directory: _Manifest
    changed: Collection[Key]


class RangeTable:
    """A table deduplicated on read by the highest ``precedence`` (a bigint expression), or else by the latest upsert.

    ``range_key`` lists the expressions over the key that order the rows. Rows with the same range key form a unit,
    which is never split across buckets and is read back as a whole. A bucket holds at most about ``bucket_rows`` rows,
    or twice the row count of its largest unit.
    """

    def __init__(
        self,
        store: Store,
        schema: str,
        key: Sequence[str],
        range_key: Sequence[ColumnOrName],
        precedence: Column | None = None,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        if bucket_rows < 1:
            raise ValueError("a bucket must hold at least one row")
        self._store = store
        self._key = list(key)
        self._precedence = precedence
        self._bucket_rows = bucket_rows
        self._stored_schema = StructType.fromDDL(f"{schema}, {PRECEDENCE} bigint")
        self._unit, self._unit_type = (
            F.struct(*range_key),
            self._rows_in([]).select(*range_key).schema,
        )
        # After its first commit, this instance is the folder's only writer and can cache the manifest.
        self._own_state: _State | None = None

    def upsert(self, df: DataFrame, batch_name: str) -> None:
        """Upsert a batch, skipping a replay of the latest one. Without a precedence, its keys must be unique."""
        state = self._state()
        if state.commit is None or state.commit.name != batch_name:
            # Invalidate the cached state: a failed write leaves an orphaned folder that only a listing can detect.
            previous_commit, self._own_state = self._own_state and state.commit, None
            with self._store.commit(batch_name, previous_commit) as commit:
                changed = self._add(commit, state.directory, df)
                full_buckets = {
                    start: folders
                    for start, folders in changed.items()
                    if self._is_full(folders)
                }
                changed |= self._rebuild(commit, full_buckets)
                state = _State(commit, state.directory | changed, changed.keys())
                self._save(state)
            self._own_state = state

    def touched(self) -> DataFrame:
        """Return the current rows for every range key in the latest batch, scanning only the affected buckets."""
        state = self._state()
        keys_df = (
            state.commit.read("rows", self._stored_schema)
            .select(self._unit.alias("_unit"))
            .distinct()
        )
        buckets = [state.directory[start] for start in state.changed]
        affected_df = join_skewed_groups(
            self._rows_in(buckets).withColumn("_unit", self._unit),
            keys_df,
            ["_unit"],
            "left_semi",
        )
        return self._current(affected_df.drop("_unit"), buckets)

    def read(self) -> DataFrame:
        """Return all current rows."""
        buckets = self._state().directory.values()
        return self._current(self._rows_in(buckets), buckets)

    def _add(self, commit: Commit, manifest: _Manifest, df: DataFrame) -> _Manifest:
        starts = sorted(manifest)
        precedence = (
            F.lit(commit.number).cast("bigint")
            if self._precedence is None
            else self._precedence
        )
        bucketed_df = df.withColumns(
            {PRECEDENCE: precedence, "_bucket": self._place(starts), "_part": F.lit(0)}
        )
        # Rebalance to avoid writing a small file per task in every bucket.
        rebalanced_df = (
            bucketed_df.hint("rebalance", "_bucket") if len(starts) > 1 else bucketed_df
        )
        new_folders = self._write(commit, "rows", rebalanced_df)
        return {
            starts[bucket]: [*manifest[starts[bucket]], folder]
            for bucket, _, folder in new_folders
        }

    def _is_full(self, folders: Sequence[_Folder]) -> bool:
        # A bucket that is still oversized after a split has a single range key, so let it double before retrying.
        max_rows = max(
            self._bucket_rows, 2 * folders[0].n_rows if len(folders) > 1 else 0
        )
        return len(folders) > _MAX_FOLDERS or _total_rows(folders) > max_rows

    def _rebuild(self, commit: Commit, full_buckets: _Manifest) -> _Manifest:
        """Compact each bucket's folders and split oversized buckets into half-full ones."""
        if not full_buckets:
            return {}
        starts = sorted(full_buckets)
        oversized = [
            i
            for i, start in enumerate(starts)
            if _total_rows(full_buckets[start]) > self._bucket_rows
        ]
        n_partitions = math.ceil(
            2 * sum(map(_total_rows, full_buckets.values())) / self._bucket_rows
        )
        compacted_df = deduplicate_by_precedence(
            self._rows_in(full_buckets.values()), self._key
        ).repartitionByRange(n_partitions, self._unit)
        part_id = F.when(
            F.col("_bucket").isin(oversized), F.spark_partition_id()
        ).otherwise(0)
        partitioned_df = compacted_df.withColumn(
            "_bucket", self._place(starts)
        ).withColumn("_part", part_id)
        rebuilt = {}
        for bucket, min_key, folder in self._write(commit, "rebuilt", partitioned_df):
            rebuilt[min_key if starts[bucket] in rebuilt else starts[bucket]] = [folder]
        return rebuilt

    def _place(self, starts: Sequence[Key]) -> Column:
        return find_range_index(self._unit, self._unit_type, starts[1:])

    def _write(
        self, commit: Commit, table: str, df: DataFrame
    ) -> list[tuple[int, Key, _Folder]]:
        """Write one folder per bucket and part, and return sorted (bucket, minimum range key, folder) tuples."""
        partition_cols = ["_bucket", "_part"]
        written_df = commit.write(
            table,
            df.sortWithinPartitions(*partition_cols, *self._key),
            partition_by=partition_cols,
        )
        partition_stats = (
            written_df.groupBy(*partition_cols)
            .agg(F.min(self._unit), F.count("*"))
            .collect()
        )
        return [
            (
                bucket,
                tuple(min_key),
                _Folder(
                    f"{commit.folder}/{table}/_bucket={bucket}/_part={part_id}", n_rows
                ),
            )
            for bucket, part_id, min_key, n_rows in sorted(partition_stats)
        ]

    def _rows_in(self, buckets: Iterable[Sequence[_Folder]]) -> DataFrame:
        return self._store.read_folders(
            [folder.path for folders in buckets for folder in folders],
            self._stored_schema,
        )

    def _current(
        self, df: DataFrame, buckets: Iterable[Sequence[_Folder]]
    ) -> DataFrame:
        needs_dedup = self._precedence is not None or any(
            len(folders) > 1 for folders in buckets
        )
        return (deduplicate_by_precedence(df, self._key) if needs_dedup else df).drop(
            PRECEDENCE
        )

    def _save(self, state: _State) -> None:
        payload = {
            "changed": [[start, state.directory[start]] for start in state.changed]
        }
        if state.commit.number % _WHOLE_DIRECTORY_EVERY == 0:
            payload["whole"] = list(state.directory.items())
        write_text(
            self._store.spark,
            f"{state.commit.path}/{_MANIFEST_FILE}",
            json.dumps(payload),
        )

    def _state(self) -> _State:
        if self._own_state:
            return self._own_state
        commits, payloads = self._store.commits(), []
        for commit in reversed(commits):
            payloads.append(
                json.loads(
                    read_text(self._store.spark, f"{commit.path}/{_MANIFEST_FILE}")
                )
            )
            if "whole" in payloads[-1]:
                break
        entries = [
            entry
            for payload in reversed(payloads)
            for entry in payload.get("whole", payload["changed"])
        ]
        manifest = {(): []} | {
            tuple(start): list(map(_Folder._make, folders))
            for start, folders in entries
        }
        if not commits:
            return _State(None, manifest, [])
        return _State(
            commits[-1], manifest, [tuple(start) for start, _ in payloads[0]["changed"]]
        )


def _total_rows(folders: Iterable[_Folder]) -> int:
    return sum(folder.n_rows for folder in folders)
