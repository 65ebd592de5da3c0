"""Queries on raw feeds: data quality, activity, volatility, spreads and fees."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import quality, ticks
from quotelab.operators.feeds import TICKS, priced_ticks
from quotelab.sources.tables import read_table, read_tables


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late rows, invalid values, timestamp ties and gaps for each raw session."""
    return quality.feed_quality(
        *read_tables(spark, data_dir, "trade_prints", "book_snapshots")
    )


def trade_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trades of each source file."""
    return quality.first_trades_per_file(read_table(spark, data_dir, "trade_prints"))


def approx_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the 100 ms bins, seconds and price levels with trades, per session."""
    return quality.session_activity(read_table(spark, data_dir, "trade_prints"))


def trades_with_prevailing_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing order book snapshot."""
    return ticks.with_prevailing_book(
        *read_tables(spark, data_dir, "trade_prints", "book_snapshots")
    )


def tick_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three rolling volatility estimates that agents observe at each tick."""
    quotes_df = read_table(spark, data_dir, "quote_ticks")
    return ticks.realized_volatility(
        priced_ticks(quotes_df), TICKS.fitted(quotes_df)
    ).drop("midprice")


def tick_volatility_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each tick's volatility over the symbol's last 100 values."""
    return ticks.volatility_z_scores(read_table(spark, data_dir, "quote_ticks"))


def tick_trade_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the notional value and fees of the trades nested in quote ticks, per symbol and day."""
    return ticks.daily_trade_fees(read_table(spark, data_dir, "quote_ticks"))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail quantiles of each symbol's spread, in basis points."""
    return ticks.spread_quantiles(read_table(spark, data_dir, "quote_ticks"))
