"""Validate strings as standard JSON and extract selected fields, with no limit on size or depth.

A ``Shape`` declares the fields to extract and their types. Types are not coerced: a field that is missing or has a
different JSON type is read as null. For duplicate keys, the last value is used.

Strings are parsed as VARIANT in the JVM. That parser rejects malformed JSON, but also valid JSON with duplicate keys or
a very long number, key or string, and it doesn't report why. Rejected strings therefore fall back to ``json_walk``,
which has no limits and whose result is final. A shape extracts the same values with either parser.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from evalframe.functions import ColumnOrName, to_column, json_walk
from evalframe.functions.json_walk import Cursor


class Shape(ABC):
    """A schema describing what to extract from a JSON value."""

    data_type: DataType

    @abstractmethod
    def from_variant(self, value: Column) -> Column:
        """Extract this shape from a VARIANT parsed in the JVM."""

    @abstractmethod
    def from_cursor(self, cursor: Cursor) -> object:
        """Parse the next value at the cursor, validating the syntax of any skipped content."""


@dataclass(frozen=True)
class Scalar(Shape):
    """A scalar value. ``admits`` checks the VARIANT type name; ``convert`` returns None on a type mismatch."""

    data_type: DataType
    admits: Callable[[Column], Column]
    convert: Callable[[object], object]

    def from_variant(self, value: Column) -> Column:
        typed_value = F.try_variant_get(value, "$", self.data_type.simpleString())
        return F.when(
            typed_value.isNotNull() & self.admits(F.schema_of_variant(value)),
            typed_value,
        )

    def from_cursor(self, cursor: Cursor) -> object:
        return self.convert(cursor.scalar())


STRING = Scalar(
    StringType(), lambda type_name: type_name == "STRING", json_walk.as_string
)
NUMBER = Scalar(
    DoubleType(),
    lambda type_name: ~type_name.isin("STRING", "BOOLEAN"),
    json_walk.as_number,
)
# A number literal with no fraction or exponent that fits in a bigint.
INTEGER = Scalar(
    LongType(), lambda type_name: type_name == "BIGINT", json_walk.as_integer
)
# A number, or 1 for true and 0 for false.
SCORE = Scalar(
    DoubleType(), lambda type_name: type_name != "STRING", json_walk.as_score
)


class StructShape(Shape):
    """Selected fields of an object, as a struct. Never null: a non-object value is treated as an empty object."""

    def __init__(self, **members: Shape) -> None:
        self._members = members
        self._absent = {
            name: shape.from_cursor(Cursor("null")) for name, shape in members.items()
        }
        self.data_type = StructType(
            [StructField(name, shape.data_type) for name, shape in members.items()]
        )

    def from_variant(self, value: Column) -> Column:
        fields = {
            name: F.try_variant_get(value, f"$.{name}", "variant")
            for name in self._members
        }
        return F.struct(
            *[
                shape.from_variant(fields[name]).alias(name)
                for name, shape in self._members.items()
            ]
        )

    def from_cursor(self, cursor: Cursor) -> dict:
        fields = dict(self._absent)
        for name in cursor.names():
            if name in self._members:
                fields[name] = self._members[name].from_cursor(cursor)
            else:
                cursor.skip()
        return fields


class ArrayShape(Shape):
    """All elements of an array."""

    def __init__(self, element_shape: Shape) -> None:
        self._item = element_shape
        self.data_type = ArrayType(element_shape.data_type)

    def from_variant(self, value: Column) -> Column:
        return F.transform(
            F.try_variant_get(value, "$", "array<variant>"), self._item.from_variant
        )

    def from_cursor(self, cursor: Cursor) -> list | None:
        if cursor.peek() != "[":
            return cursor.skip()
        return [self._item.from_cursor(cursor) for _ in cursor.items()]


class MapShape(Shape):
    """All entries of an object, as an unordered array of (``name``, ``value``) structs. Empty for non-objects."""

    def __init__(self, value: Shape) -> None:
        self._value = value
        self.data_type = ArrayType(StructShape(name=STRING, value=value).data_type)

    def from_variant(self, value: Column) -> Column:
        def parse_entry(entry: Column) -> Column:
            return F.struct(
                entry["key"].alias("name"),
                self._value.from_variant(entry["value"]).alias("value"),
            )

        entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        return F.coalesce(F.transform(entries, parse_entry), F.array())

    def from_cursor(self, cursor: Cursor) -> list:
        return list(
            {
                json_walk.as_text(name): self._value.from_cursor(cursor)
                for name in cursor.names()
            }.items()
        )


class NormalizedJson(Shape):
    """The whole value rewritten without duplicate keys or raw control characters; null if the JVM parses it as is."""

    data_type = StringType()

    def from_variant(self, value: Column) -> Column:
        return F.lit(None).cast(self.data_type)

    def from_cursor(self, cursor: Cursor) -> str:
        return cursor.rewritten()


def with_json(
    df: DataFrame,
    output_col: str,
    json_col: ColumnOrName,
    shape: Shape,
    control_characters: bool = False,
) -> DataFrame:
    """Add the struct ``output_col`` with the extracted ``value``; null unless the input is exactly one JSON value.

    ``control_characters`` allows unescaped control characters, such as line breaks, inside strings.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is wrapped in
    an array with its own hash appended as a sentinel: the sentinel is parsed as the second element only if the input
    contains one value and nothing else.
    """
    data_type = StructShape(value=shape).data_type
    arrow_type = to_arrow_type(data_type)

    def parse_json(content: bytes) -> dict | None:
        cursor = Cursor(content.decode(errors="replace"), control_characters)
        try:
            value = shape.from_cursor(cursor)
            cursor.expect("")
        except ValueError:
            return None
        return {"value": value}

    @F.arrow_udf(data_type)
    def fallback_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_json(content) if content else None for content in batch.to_pylist()],
            arrow_type,
        )

    sentinel = F.xxhash64("_text").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "_text", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_pair", "$[1]", "string") == sentinel
    parsed = _with_column_evaluated_once(
        df.withColumn("_text", to_column(json_col)), "_pair", wrapped
    )
    parsed = _with_column_evaluated_once(
        parsed,
        "_parsed",
        F.when(is_single_value, F.try_variant_get("_pair", "$[0]", "variant")),
    )
    jvm_result = F.struct(shape.from_variant(F.col("_parsed")).alias("value"))
    parsed = _with_column_evaluated_once(
        parsed, output_col, F.when(F.col("_parsed").isNotNull(), jvm_result)
    )
    rejected = F.when(F.col(output_col).isNull(), F.col("_text").cast("binary"))
    return _with_column_evaluated_once(
        parsed, output_col, F.coalesce(output_col, fallback_udf(rejected))
    ).drop("_text", "_pair", "_parsed")


def diagnose_json(json_col: ColumnOrName, control_characters: bool = False) -> Column:
    """Return the ``kind`` and ``position`` of the ``ParseFailure``; null if the input is null or one valid JSON value.

    Every string is parsed in Python, so pass only those that ``with_json`` rejected.
    """
    data_type = StructShape(kind=STRING, position=INTEGER).data_type
    arrow_type = to_arrow_type(data_type)

    def find_parse_failure(content: bytes | None) -> json_walk.ParseFailure | None:
        return (
            None
            if content is None
            else Cursor(content.decode(errors="replace"), control_characters).fault()
        )

    @F.arrow_udf(data_type)
    def diagnose_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(find_parse_failure, batch.to_pylist()), arrow_type)

    return diagnose_udf(to_column(json_col).cast("binary"))


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column that is evaluated only once, since the optimizer can't inline expressions through a generator."""
    return df.withColumn(output_col, F.explode(F.array(value)))
