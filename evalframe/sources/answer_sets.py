"""Read and write answer sets as JSON, the interchange format between stages."""

from pyspark.sql import DataFrame

from evalframe.sources.store import Schema, Store
from evalframe.sources.tables import SCHEMAS


def write_answers(answers: DataFrame, store: Store) -> None:
    """Write answers as JSON Lines, overwriting the store's previous contents.

    One line per case allows large runs to be written and read in parallel. Non-ASCII text is not escaped.
    """
    store.write("answers", answers, "json")


def read_answers(
    store: Store, schema: Schema = SCHEMAS["baseline_answers"]
) -> DataFrame:
    return store.latest().read("answers", schema, "json")
