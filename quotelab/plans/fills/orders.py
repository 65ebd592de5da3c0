"""Queries on paper-trading order outcomes and fill model predictions."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import orders
from quotelab.sources.tables import read_table, read_tables


def order_fill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, fill rate, and mean fill size and price per run and symbol."""
    return orders.fill_metrics(read_table(spark, data_dir, "order_events"))


def fill_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the five standard fill models against actual fills."""
    return orders.score_fill_models(read_table(spark, data_dir, "order_events"))


def partial_fill_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's expected and sampled fill quantities under the two partial-fill models."""
    return orders.partial_fills(read_table(spark, data_dir, "order_events"))


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running inventory, cash and mark-to-market PnL after each fill, per run."""
    return orders.position_ledger(
        *read_tables(spark, data_dir, "order_events", "quote_ticks")
    )


def fill_adverse_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill slippage and next-tick price drift per symbol and side."""
    return orders.adverse_selection(
        *read_tables(spark, data_dir, "order_events", "quote_ticks")
    )
