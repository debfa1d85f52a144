"""A streaming query paired with the output table that it maintains."""

import itertools
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evalframe.session import fixed_task_count
from evalframe.sources.store import Store

PUBLISHED = "published"

# Without a watermark, state grows with the number of keys, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming table: ``apply_batch`` writes a micro-batch of ``changes``; ``read`` returns the current result.

    ``apply_batch`` must end by committing the batch's name to the store's ``published`` subfolder. A batch
    replayed after a restart keeps its name, and is skipped if it was already committed.

    ``settings`` holds everything that the stored rows depend on besides the input. A stream doesn't reprocess old
    input, so resuming with different settings raises an error.
    """

    changes: DataFrame
    store: Store
    apply_batch: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]
    settings: Mapping[str, object] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at an interval such as '1 minute', or else with ``availableNow``."""
        if self.settings:
            self.store.pin(**self.settings)
        batch_counter = itertools.count()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch_name = f"batch-{batch_id}"
            # Only the first batch after a start can be a replay.
            if next(batch_counter) == 0 and batch_name in self.store / PUBLISHED:
                # The batch must still be executed, or the streaming state would not be saved.
                batch.write.save(format="noop", mode="append")
            else:
                self.apply_batch(batch, batch_name)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        spark = self.changes.sparkSession
        with _apply_default_settings(
            spark,
            {
                **_ROCKSDB_STATE_CONFIG,
                "spark.sql.shuffle.partitions": str(fixed_task_count(spark)),
            },
        ):
            return writer.start(checkpointLocation=f"{self.store.path}/progress")

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the stream, wait until it ends or is stopped, and return the result."""
        self.start(interval).awaitTermination()
        return self.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Eagerly cache a batch for reuse, and unpersist it on exit."""
    batch.persist().count()
    try:
        yield
    finally:
        batch.unpersist()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
