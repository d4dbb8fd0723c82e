"""Numeric column expressions with well-defined handling of missing values and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(
    numerator: Column | str, denominator: Column | str, default: float | None = 0.0
) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero or either operand is null."""
    return F.coalesce(
        F.try_divide(numerator, denominator), F.lit(default).cast("double")
    )


def deterministic_mean(col_name: str) -> Column:
    """Average doubles below one billion, summing them as decimals so that the result is independent of row order."""
    return F.avg(F.col(col_name).cast("decimal(34, 24)")).cast("double")


def number_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and non-numeric values with null."""
    return F.nanvl(F.col(col_name).try_cast("double"), F.lit(None).cast("double"))


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    number = F.col(col_name).cast("double")
    return F.when(F.abs(number) < float("inf"), number)
