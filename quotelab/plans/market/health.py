"""Raw feed health checks: repair price outliers and measure order exposure to feed gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import gaps, outliers
from quotelab.operators.outliers import OutlierRule
from quotelab.session import scratch_path
from quotelab.sources.files import write_table
from quotelab.sources.tables import read_input, table_path, table_paths


def repair_trades(
    spark: SparkSession, trades: str, output: str, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Replace outlier and invalid prices with the rolling median, and return every trade with its status.

    Writes four Parquet tables to a new output directory: `verdicts` (every trade with its status), `trade_prints`
    (the cleaned feed, usable as replay job input), `repairs` (trades whose status is not `ok`, with their original
    price) and `sessions` (counts of repaired and unrepairable trades).
    """
    raw_df = read_input(spark, trades, "trade_prints")
    classified_df = write_table(
        outliers.repair_prices(raw_df, rule), table_path(output, "verdicts")
    )
    cleaned_df = classified_df.withColumn("price", F.col("clean_price")).select(
        *raw_df.columns
    )
    write_table(cleaned_df, table_path(output, "trade_prints"))
    write_table(classified_df.where("status != 'ok'"), table_path(output, "repairs"))
    write_table(outliers.repair_report(classified_df), table_path(output, "sessions"))
    return classified_df


def measure_gap_exposure(
    spark: SparkSession,
    ticks: str,
    trades: str,
    books: str,
    orders: str,
    output: str,
    silent_after: int = gaps.SILENT_AFTER_SECONDS,
) -> DataFrame:
    """Find feed gaps longer than `silent_after` seconds and summarise the orders placed during each one.

    Writes two Parquet tables to a new output directory: `gaps` and `exposed_orders`, which has one row per order and
    matching gap.
    """
    feeds = read_input(spark, ticks, "quote_ticks"), read_input(
        spark, trades, "trade_prints"
    )
    timestamps_df = gaps.collect_feed_timestamps(
        *feeds, read_input(spark, books, "book_snapshots")
    )
    gaps_df = write_table(
        gaps.find_feed_gaps(timestamps_df, seconds=silent_after),
        table_path(output, "gaps"),
    )
    exposed_orders = gaps.orders_in_gaps(
        read_input(spark, orders, "order_events"), gaps_df
    )
    return gaps.summarise_gap_exposure(
        gaps_df, write_table(exposed_orders, table_path(output, "exposed_orders"))
    )


def trade_outlier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the median and MAD of its centred 51-trade window, its status and its cleaned price."""
    classified_df = repair_trades(
        spark,
        table_path(data_dir, "trade_prints"),
        scratch_path(spark, "repaired-trades"),
    )
    ts = F.timestamp_micros("ts_us").alias("ts")
    result_cols = ["price", "median_price", "mad", "status", "clean_price"]
    return classified_df.select("trade_id", "exchange", "symbol", ts, *result_cols)


def feed_gap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market feed gap longer than ten seconds, with the orders placed and filled during it."""
    inputs = table_paths(
        data_dir, "quote_ticks", "trade_prints", "book_snapshots", "order_events"
    )
    return measure_gap_exposure(spark, *inputs, scratch_path(spark, "gap-exposure"))
