"""Rolling volatility estimates as window expressions."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.stats import EPSILON, rolling_window

# Agents estimate volatility from the last 20 prices, annualised over 252 days, after a 10-price warm-up.
PRICE_WINDOW = 20
MIN_WARMUP_PRICES = 10
ANNUALISATION_FACTOR = math.sqrt(252)
FIRST_TICK_VOLATILITY = 0.01

# Volatility z-scores use the last 100 observations and require more than 10.
Z_WINDOW = 100
Z_MIN_PERIODS = 10


def simple_return(name: str, window: WindowSpec) -> Column:
    """Return the relative change from the previous row, or null for the first row or a previous value of 0."""
    return F.try_divide(F.col(name), F.lag(name).over(window)) - 1


def price_change_stddev(price_changes: str, window: WindowSpec) -> Column:
    """Return the rolling population standard deviation of price changes, or null if there are none."""
    return F.stddev_pop(price_changes).over(rolling_window(window, PRICE_WINDOW - 1))


def annualised_volatility(
    log_returns: str, price_count: Column, window: WindowSpec
) -> Column:
    """Return annualised volatility, or 0 during the warm-up period."""
    return F.when(
        price_count >= MIN_WARMUP_PRICES,
        ANNUALISATION_FACTOR * price_change_stddev(log_returns, window),
    ).otherwise(0.0)


def with_rolling_stats(
    df: DataFrame, name: str, window: WindowSpec, num_rows: int
) -> DataFrame:
    """Add `window_size`, `window_mean` and `window_std` (population) of a non-null column over the last `num_rows` rows.

    Spark recomputes a sliding frame for every row, so large frames are combined from per-block aggregates. Block
    means are centred on the current row's value, which keeps the standard deviation of constant values exactly 0.
    """
    block_size = max(
        size for size in range(1, math.isqrt(num_rows) + 1) if num_rows % size == 0
    )
    moments = {"_n": F.count(name), "_mean": F.avg(name), "_var": F.var_pop(name)}
    # Averaging identical values can introduce rounding error, so use the value itself.
    block_expr = f"struct(double(_n) AS n, nvl(if(_var = 0, {name}, _mean), 0D) AS mean, nvl(_var, 0D) AS var) AS _own"
    # Avoiding nulls keeps the generated method small enough for the JVM to compile.
    empty_block = F.expr("struct(0D AS n, 0D AS mean, 0D AS var)")
    lags = range(block_size, num_rows, block_size)
    lagged_blocks = {
        f"_back{lag}": F.coalesce(F.lag("_own", lag).over(window), empty_block)
        for lag in lags
    }

    def sum_over_blocks(template: str) -> str:
        return " + ".join(
            template.format(s=column, value=f"nvl({name}, 0D)")
            for column in ("_own", *lagged_blocks)
        )

    size = sum_over_blocks("{s}.n")
    sum_deviations = sum_over_blocks("{s}.n * ({s}.mean - {value})")
    sum_squares = sum_over_blocks(
        "{s}.n * ({s}.var + ({s}.mean - _centre) * ({s}.mean - _centre))"
    )
    return (
        df.withColumns(
            {
                column: moment.over(rolling_window(window, block_size))
                for column, moment in moments.items()
            }
        )
        .selectExpr("*", block_expr)
        .withColumns(lagged_blocks)
        .selectExpr(
            "*",
            f"{size} AS _size",
            f"nvl({name} + ({sum_deviations}) / _size, 0D) AS _centre",
        )
        .selectExpr(
            *df.columns,
            "int(_size) AS window_size",
            "_centre AS window_mean",
            f"sqrt(({sum_squares}) / _size) AS window_std",
        )
    )


def with_z_score(df: DataFrame, name: str, window: WindowSpec) -> DataFrame:
    """Add the rolling z-score `vol_z`, along with `window_size` and `window_mean`.

    The z-score is 0 if the window has too few observations or zero variance.
    """
    z_score = (F.col(name) - F.col("window_mean")) / (F.col("window_std") + EPSILON)
    is_defined = F.expr(f"window_size > {Z_MIN_PERIODS} AND window_std > 0")
    stats_df = with_rolling_stats(df, name, window, Z_WINDOW)
    return stats_df.withColumn(
        "vol_z", F.when(is_defined, z_score).otherwise(0.0)
    ).drop("window_std")


def z_scores(values: np.ndarray) -> np.ndarray:
    """Compute rolling z-scores along the first axis. NumPy equivalent of `vol_z` in `with_z_score`."""
    sums = np.stack([np.ones_like(values), values, values * values]).cumsum(axis=1)
    sums[:, Z_WINDOW:] = sums[:, Z_WINDOW:] - sums[:, :-Z_WINDOW]
    size = sums[0]
    mean = sums[1] / sums[0]
    mean_square = sums[2] / sums[0]
    std = np.sqrt(np.maximum(mean_square - mean * mean, 0.0))
    return np.where(size > Z_MIN_PERIODS, (values - mean) / (std + EPSILON), 0.0)
