"""Assign rows to key ranges defined by sorted boundaries, without a join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Key column values: non-null integers or strings, which sort identically in Spark and Python.
Key = tuple


def find_range_index(
    key: Column, key_type: StructType, boundaries: Sequence[Key]
) -> Column:
    """Count the sorted boundaries that are less than or equal to the ``key`` struct, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.from_json(
        F.lit(json.dumps([dict(zip(key_type.names, bound)) for bound in boundaries])),
        ArrayType(key_type),
    )
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)
