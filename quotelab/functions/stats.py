"""Aggregate and window expressions shared across reports."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Added to a standard deviation or variance to avoid division by zero.
EPSILON = 1e-8

# Sums and means are rounded to this many decimals for ranking, so summation order can't break ties.
RANK_DECIMALS = 9


def sharpe(name: str) -> Column:
    """Return the non-annualised Sharpe ratio (mean / population stddev), or 0 with fewer than two distinct values."""
    return F.expr(
        f"if(max({name}) > min({name}), try_divide(avg({name}), stddev_pop({name})), 0D)"
    )


def share(condition: str) -> Column:
    """Return the fraction of rows matching a condition, ignoring rows where it is null."""
    return F.expr(f"avg(int({condition}))")


def sum_or_zero(expression: str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.expr(f"coalesce(sum({expression}), 0)")


def last_non_null(name: str, *order_by: str) -> Column:
    """Return the last non-null value in a group, ordered by `order_by`."""
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    return F.expr(f"max_by({name}, if({name} IS NULL, NULL, {sort_key}))")


def weighted_mean(name: str, weight: str) -> Column:
    return F.expr(f"sum({weight} * {name}) / sum({weight})")


def pooled_variance(size: str, mean: str, variance: str) -> Column:
    """Combine per-group sizes, means and variances into the overall population variance."""
    between_var = (
        weighted_mean(f"{mean} * {mean}", size) - weighted_mean(mean, size) ** 2
    )
    means_differ = F.max(mean) > F.min(mean)
    return weighted_mean(variance, size) + F.when(
        means_differ & (between_var > 0), between_var
    ).otherwise(0.0)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rolling_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window frame of the last `num_rows` rows, including the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def drawdown(name: str, window: WindowSpec) -> Column:
    """Return the running maximum minus the current value."""
    return F.max(name).over(expanding_window(window)) - F.col(name)


def diff_from_previous(name: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, using 0 as the baseline for the first row."""
    return F.col(name) - F.lag(name, 1, 0.0).over(window)
