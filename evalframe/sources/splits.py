"""QA datasets stored as Parquet, partitioned by split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.sources.store import Schema, Store
from evalframe.sources.tables import SCHEMAS


def write_splits(qa_df: DataFrame, store: Store) -> None:
    """Write all rows and columns partitioned by split, superseding the store's previous contents."""
    store.write("qa_rows", qa_df, partition_by=["split"])


def read_split(
    store: Store, split: str, schema: Schema = SCHEMAS["qa_rows"]
) -> DataFrame:
    """Read one split. Partition pruning skips the files of the other splits."""
    return store.latest().read("qa_rows", schema).filter(F.col("split") == split)
