"""Text expressions. Lengths and offsets are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from evalframe.functions import ColumnOrName, to_column

# Unicode whitespace and the separators U+001C to U+001F, matching Python's str.strip.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_PATTERN = "[A-Za-z0-9]+"
CHARACTERS_PER_TOKEN = 4
PREVIEW_LENGTH = 100

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. By default, Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def is_filled(value: ColumnOrName, data_type: DataType = TEXT) -> Column:
    """Return true unless the value is null, '' or an empty array. Whitespace-only strings count as non-empty."""
    size = (
        F.array_size(value)
        if isinstance(data_type, ArrayType)
        else F.octet_length(value)
    )
    return F.coalesce(size > 0, F.lit(False))


def to_text(value: ColumnOrName, data_type: DataType = TEXT) -> Column:
    """Cast a value to a non-null string. For arrays, strip the non-empty elements and join them with newlines."""
    if isinstance(data_type, ArrayType):
        items = F.filter(
            to_column(value).cast("array<string>"), lambda item: item != ""
        )
        return empty_if_null(F.array_join(F.transform(items, strip), "\n"))
    return empty_if_null(to_column(value).cast("string"))


def preview(text: ColumnOrName, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate a string for logs and reports."""
    return F.substring(text, 1, length)


def words(text: ColumnOrName) -> Column:
    """Split a string into ASCII alphanumeric tokens, preserving order, case and duplicates."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def estimate_tokens_from_length(length: ColumnOrName) -> Column:
    """Estimate the token count of a string from its length."""
    return F.floor(to_column(length) / CHARACTERS_PER_TOKEN)


def estimated_tokens(text: ColumnOrName) -> Column:
    return estimate_tokens_from_length(F.length(text))


def common_prefix_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the length of the longest common prefix in code points, using binary search."""
    min_length = F.least(F.length(left), F.length(right))
    exponents = F.sequence(F.ceil(F.log2(min_length + 1)), F.lit(0), F.lit(-1))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate = F.least(prefix_length + F.pow(F.lit(2), exponent), min_length).cast(
            "int"
        )
        return F.when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(prefix_length)

    return F.aggregate(exponents, F.lit(0), extend_prefix)
