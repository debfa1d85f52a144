"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName, to_column

EPSILON = 1e-9


def finite(number: ColumnOrName) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), to_column(number))


def snap_to_zero(number: ColumnOrName) -> Column:
    """Replace values within ``EPSILON`` of zero with 0.0 to suppress floating-point rounding error."""
    return F.when(F.abs(number) <= EPSILON, 0.0).otherwise(to_column(number))


def snapped_delta(before: ColumnOrName, after: ColumnOrName) -> Column:
    return snap_to_zero(to_column(after) - to_column(before))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding down."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding up."""
    return floor_div(to_column(dividend) + divisor - 1, divisor)


def round_exact(number: ColumnOrName, places: int) -> Column:
    """Round a double half-to-even based on its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat 0.0005 as a tie
    even though the double is slightly larger. Scaling can introduce the same false tie, so the rounding error
    of the scaled product, computed exactly with Dekker's splitting, determines the rounding direction.
    """
    if not 0 <= places <= 11:
        raise ValueError("places must lie between 0 and 11")
    number, scale = to_column(number), 10.0**places
    scaled = number * scale
    split_product = number * float(2**27 + 1)
    high = split_product - (split_product - number)
    error = (high * scale - scaled) + (number - high) * scale
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(scaled) < float(2**53), F.rint(scaled + tie_correction) / scale
    ).otherwise(number)


def running_sums(values: ColumnOrName) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending one sum at a time would copy the array for every element. A Hillis-Steele scan, which adds the
    array to itself shifted by 1, 2, 4 and so on, needs only O(log n) copies.
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(F.lit(2), exponent).cast("int")), sums
        )
        return F.zip_with(sums, F.slice(shifted, 1, F.size(sums)), lambda x, y: x + y)

    max_exponent = F.floor(F.log2(F.greatest(F.array_size(values), F.lit(1))))
    return F.aggregate(
        F.sequence(F.lit(0), max_exponent), to_column(values), add_shifted
    )


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the mean of ``value`` weighted by ``weight``, or null if the weights sum to 0."""
    return F.try_divide(F.sum(to_column(value) * to_column(weight)), F.sum(weight))


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
