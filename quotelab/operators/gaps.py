"""Detect gaps in market data feeds and find the orders placed during them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.clock import SECOND, floor_div
from quotelab.functions.stats import sum_or_zero
from quotelab.operators.joins import interval_join
from quotelab.operators.series import Series, running_max
from quotelab.session import materialize

SILENT_AFTER_SECONDS = 10
FEED = ["feed", "exchange", "symbol"]
GAP = [*FEED, "gap_start", "gap_end"]


def collect_feed_timestamps(
    ticks: DataFrame, trades: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the `ts_us` of every row in the three feeds, valid or not. Quotes use an empty string as the exchange."""
    feeds = [
        ticks.selectExpr(
            "'quotes' AS feed", "'' AS exchange", "symbol", "unix_micros(ts) AS ts_us"
        ),
        trades.selectExpr("'trades'", "exchange", "symbol", "ts_us"),
        books.selectExpr("'book'", "exchange", "symbol", "ts_us"),
    ]
    return reduce(DataFrame.union, feeds)


def find_feed_gaps(
    df: DataFrame,
    keys: Sequence[str] = tuple(FEED),
    seconds: int = SILENT_AFTER_SECONDS,
) -> DataFrame:
    """Return consecutive timestamps per key that are more than `seconds` apart, as `gap_start` and `gap_end`.

    A gap cannot fit within a bin of that width, so each bin is reduced to its min and max timestamp before the shuffle.
    """
    bins = df.groupBy(*keys, floor_div(F.col("ts_us"), seconds * SECOND).alias("bin"))
    bin_bounds = materialize(
        bins.agg(F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us")),
        "active-bins",
    )
    return (
        Series(keys, ["bin"])
        .scan(bin_bounds, heard_us=running_max("last_us", own_row=False))
        .where(F.col("first_us") - F.col("heard_us") > seconds * SECOND)
        .selectExpr(
            *keys,
            "timestamp_micros(heard_us) AS gap_start",
            "timestamp_micros(first_us) AS gap_end"
        )
    )


def orders_in_gaps(orders: DataFrame, gaps: DataFrame) -> DataFrame:
    """Join each deduplicated order to every gap for its symbol that strictly contains its timestamp."""
    deduped_orders = orders.select(
        "order_id", "run_id", "symbol", "ts", "side", "qty", "filled"
    ).distinct()
    points = deduped_orders.withColumn("ts_us", F.unix_micros("ts"))
    intervals = gaps.withColumns(
        {"start_us": F.unix_micros("gap_start"), "end_us": F.unix_micros("gap_end")}
    )
    joined_df = interval_join(
        points, intervals, ["symbol"], "ts_us", "start_us", "end_us"
    )
    return joined_df.select(*GAP, *deduped_orders.drop("symbol").columns)


def summarise_gap_exposure(gaps: DataFrame, gap_orders: DataFrame) -> DataFrame:
    """Return each gap's duration, order, run and fill counts, and traded quantities (0 for gaps without any)."""
    return (
        gap_orders.unionByName(gaps, allowMissingColumns=True)
        .groupBy(*GAP)
        .agg(
            F.expr("unix_micros(gap_end) - unix_micros(gap_start) AS gap_us"),
            F.expr("count(order_id) AS order_count"),
            F.expr("count(DISTINCT run_id) AS run_count"),
            F.expr("count_if(filled) AS fills"),
            sum_or_zero("if(filled AND side = 'bid', qty, NULL)").alias("bought_qty"),
            sum_or_zero("if(filled AND side = 'ask', qty, NULL)").alias("sold_qty"),
        )
    )
