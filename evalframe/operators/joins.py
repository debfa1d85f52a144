"""Joins on potentially skewed keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to the columns of their run, dataset or other group, without sending a whole group to one task.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits skewed
    partitions. However, it won't split them when an aggregation or another join shares the join's shuffle,
    which is the usual case here. Wrapping the join keys in a struct with a tag unique to this join forces
    a dedicated shuffle. Struct comparison also makes the join null-safe: null keys match each other.
    """
    key_aliases = {name: f"_group_{name}" for name in join_keys}
    tag = zlib.crc32(repr((df.columns, groups.columns)).encode())

    def build_tagged_key(names: Sequence[str]) -> str:
        return f"struct({tag}, {', '.join(f'{name} AS key{index}' for index, name in enumerate(names))})"

    join_condition = F.expr(
        f"{build_tagged_key(join_keys)} = {build_tagged_key(list(key_aliases.values()))}"
    )
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
