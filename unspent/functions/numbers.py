"""Exact arithmetic on hours, dollars and rates. Arguments are SQL expressions.

A cast to a decimal type rounds half away from zero, so each result is rounded once, by its cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_two_places(value: str) -> Column:
    """Round to two decimal places, the scale used for dollars and booked hours."""
    return F.expr(f"CAST({value} AS DECIMAL(18, 2))")


def round_to_four_places(value: str) -> Column:
    """Round to four decimal places, the scale used for rates and estimated hours."""
    return F.expr(f"CAST({value} AS DECIMAL(18, 4))")


def sum_or_zero(value: str, where: str | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    filtered_value = value if where is None else f"CASE WHEN {where} THEN {value} END"
    return round_to_two_places(f"coalesce(sum({filtered_value}), 0)")


def mean(value: str) -> Column:
    """Return the mean of an amount. Avoids ``avg``, which first rounds to six decimal places."""
    return round_to_two_places(
        f"try_divide(CAST(sum({value}) AS DECIMAL(22, 4)), count({value}))"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage, treating a null numerator as 0; null if the denominator is 0 or null."""
    # Cast first: dividing the high-precision decimals from sums would reduce the quotient's scale.
    numerator, denominator = (
        f"CAST(coalesce({amount}, 0) AS DECIMAL(18, 2))"
        for amount in (numerator, denominator)
    )
    return round_to_two_places(f"try_divide(100 * {numerator}, {denominator})")


def to_hundredths(value: str) -> Column:
    """Convert a scale-2 decimal to integer hundredths, which Spark sums and shuffles much faster."""
    return F.expr(f"CAST(({value}) * 100 AS BIGINT)")


def from_hundredths(value: str) -> Column:
    """Convert integer hundredths to a decimal; the inverse of :func:`to_hundredths`."""
    return round_to_two_places(f"({value}) * 0.01")


def divide_hundredths(
    hundredths: str, divisor: str, *, to_subtract: bool = False
) -> str:
    """Return SQL that divides hundredths by an integer, giving null if the divisor is 0.

    Integer division is much faster than decimal division, and :func:`round_to_four_places` only
    needs five decimal places. With ``to_subtract``, the quotient is rounded up at the fifth place
    so that subtracting it gives a truncated difference.
    """
    ceil_offset = f" + greatest({divisor} - 1, 0)" if to_subtract else ""
    return f"IF({divisor} = 0, NULL, ((({hundredths}) * 1000{ceil_offset}) DIV {divisor}) * 0.00001)"
