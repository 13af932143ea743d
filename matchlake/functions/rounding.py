"""Exact rounding in integer arithmetic. Operands are column names or other SQL expressions.

A floating-point quotient can round ties incorrectly (23 / 40 gives 0.57), and a floating-point sum
depends on how rows are partitioned. Ratios are therefore kept as integer hundredths and only
converted to doubles for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_scaled_ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Round ``scale * numerator / denominator`` to an integer, with ties away from zero.

    Returns null if the denominator is 0. Only the remainder is scaled before dividing, so large
    sums don't overflow.
    """
    n = f"bigint({numerator})"
    d = f"if(({denominator}) = 0, NULL, bigint({denominator}))"
    half = f"if({n} < 0, -1, 1) * abs({d})"
    return F.expr(
        f"({n} div {d}) * {scale} + (({n} % {d}) * {2 * scale} + {half}) div (2 * {d})"
    )


def round_ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return the ratio of two integers as a double, rounded exactly to ``places`` decimals."""
    return round_scaled_ratio(numerator, denominator, 10**places) / 10**places


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return round_ratio(f"100 * bigint({part})", total)


def rounded_mean(value: str, places: int = 2) -> Column:
    """Aggregate: compute the mean of the non-null integer values, rounded exactly."""
    return round_ratio(f"sum({value})", f"count({value})", places)
