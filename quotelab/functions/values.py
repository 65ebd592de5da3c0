"""Helpers for cleaning feed values. Feeds encode missing values as NaN, which Spark sorts above every number."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *(-?[0-9]+(?:\.[0-9]+)?) *\z"
UNSIGNED_INT_PATTERN = r"\A *([0-9]{1,18}) *\z"


def nan_to_null(*names: str) -> list[Column]:
    """Replace NaN with null in the given columns, preserving their names."""
    return [F.expr(f"nanvl({name}, NULL) AS {name}") for name in names]


def is_positive(*names: str) -> Column:
    """Check whether all the columns are greater than 0. Null and NaN evaluate to false."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {name} > 0 AND NOT isnan({name})" for name in names
        )
    )


def plain_decimal(name: str) -> Column:
    """Parse a plain decimal string, optionally space-padded, as a double. Anything else becomes null."""
    return F.regexp_extract(name, DECIMAL_PATTERN, 1).try_cast("double")


def plain_count(name: str) -> Column:
    """Parse an unsigned integer string, optionally space-padded, as a long. Anything else becomes null."""
    return F.regexp_extract(name, UNSIGNED_INT_PATTERN, 1).try_cast("long")


def array_size_or_zero(name: str) -> Column:
    """Return the array length, or 0 for null."""
    return F.expr(f"coalesce(array_size({name}), 0)")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def basis_points(difference: Column, price: Column) -> Column:
    return F.try_divide(10000 * difference, price)


def format_two_decimals(name: str) -> Column:
    """Format a number to two decimal places, matching C and Python rounding. Null becomes `n/a`.

    Java formats 2.675 as 2.68, although the double is slightly below 2.675. Multiplying by 64, 32 and 4 is
    exact, so summing those products recovers the rounding error needed to resolve apparent ties.
    """
    cents = F.col(name) * 100
    error = F.expr(f"{name} * 64 - {name} * 100 + {name} * 32 + {name} * 4")
    rounded_cents = F.rint(
        F.when(F.abs(cents % 1) == 0.5, cents + F.signum(error) / 2).otherwise(cents)
    )
    return F.when(F.isnull(name), "n/a").otherwise(
        F.format_string("%.2f", rounded_cents / 100)
    )
