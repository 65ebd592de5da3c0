"""Data quality checks to run on raw trades and order books before conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.clock import MILLISECOND, MINUTE, SECOND, floor_div
from quotelab.functions.values import is_positive
from quotelab.operators.feeds import SESSION, with_session_date, with_top_of_book
from quotelab.operators.series import SLICE, Series

# Theta sketches with 2^14 entries: exact up to that many values, and about 0.8 % standard error beyond.
SKETCH_LOG_ENTRIES = 14


def feed_quality(
    trades: DataFrame, books: DataFrame, late_after_us: int = MINUTE
) -> DataFrame:
    """Report duplicate, late and invalid rows, timestamp ties and the longest gap per feed and session."""
    is_late = F.expr(f"received_us - ts_us > {late_after_us} AS late")
    common_columns = ["exchange", "symbol", "ts_us", is_late]
    is_invalid_book = F.expr("NOT coalesce(best_bid < best_ask, false)")
    events = trades.select(
        F.lit("trades"), "trade_id", ~is_positive("price", "amount"), *common_columns
    ).union(
        with_top_of_book(books).select(
            F.lit("book"), "snapshot_id", is_invalid_book, *common_columns
        )
    )
    events = with_session_date(
        events.toDF("feed", "id", "bad", "exchange", "symbol", "ts_us", "late")
    )
    deduplicated = events.groupBy(*events.columns).agg(F.count("*").alias("copies"))

    keys = ["feed", *SESSION]
    slice_window = Window.partitionBy(SLICE, *keys).orderBy("ts_us")
    count_exprs = {
        "raw_rows": "sum(copies)",
        "repeated_rows": "sum(copies - 1)",
        "late_rows": "count_if(late)",
        "bad_rows": "count_if(bad)",
        "tied_rows": "count_if(gap = 0)",
    }
    slice_stats = (
        Series(keys, ["ts_us"])
        .fitted(events)
        .sliced(deduplicated)
        .withColumn("gap", F.col("ts_us") - F.lag("ts_us").over(slice_window))
        .groupBy(*keys, SLICE)
        .agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()],
            F.expr("max(nullif(gap, 0)) AS gap_inside"),
            F.expr("min(ts_us) AS first_us"),
            F.expr("max(ts_us) AS last_us"),
        )
    )
    boundary_gap = F.col("first_us") - F.lag("last_us").over(
        Window.partitionBy(*keys).orderBy(SLICE)
    )
    return (
        slice_stats.withColumn("gap", F.greatest("gap_inside", boundary_gap))
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.max("gap").alias("max_gap_us"),
        )
    )


def first_trades_per_file(trades: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` distinct trades with the lowest ids in each file, numbered from 1.

    Each input partition is first filtered to its own lowest ids, which minimises the shuffle.
    """
    columns = ["trade_id", "exchange", "symbol", "ts_us", "side", "price", "amount"]
    split_window = Window.partitionBy("file_id", "split").orderBy("trade_id")
    candidates = (
        trades.select("file_id", *columns)
        .withColumn("split", F.spark_partition_id())
        .withColumn("row_no", F.dense_rank().over(split_window))
        .where(F.col("row_no") <= limit)
        .dropDuplicates(["file_id", "trade_id"])
    )
    return (
        candidates.withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy("file_id").orderBy("trade_id")),
        )
        .where(F.col("row_no") <= limit)
        .select("file_id", "row_no", *columns)
    )


def session_activity(trades: DataFrame, bin_us: int = 100 * MILLISECOND) -> DataFrame:
    """Estimate the number of distinct bins, seconds and price levels with trades per session, in one aggregation."""
    binned_trades = with_session_date(trades).select(
        *SESSION,
        floor_div(F.col("ts_us"), bin_us).alias("active_bins"),
        floor_div(F.col("ts_us"), SECOND).alias("active_seconds"),
        F.when(is_positive("price"), F.col("price")).alias("price_levels"),
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(name, SKETCH_LOG_ENTRIES)).alias(
            name
        )
        for name in ("active_bins", "active_seconds", "price_levels")
    ]
    return binned_trades.groupBy(*SESSION).agg(
        F.expr("max(active_bins) - min(active_bins) + 1 AS span_bins"), *estimates
    )
