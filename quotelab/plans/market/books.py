"""Full-depth order book queries."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import depth
from quotelab.sources.tables import read_table


def book_depth_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price levels added, removed or resized in each snapshot, across the full book depth."""
    return depth.depth_changes(read_table(spark, data_dir, "book_snapshots"))


def market_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of market buy and sell orders per snapshot for each of the agents' five order sizes."""
    return depth.order_costs(read_table(spark, data_dir, "book_snapshots"))
