"""Load recorded or sampled episodes for back-tests."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import episodes
from quotelab.settings import MarketSettings
from quotelab.sources.tables import read_table, read_ticks, table_path


def read_episodes(
    spark: SparkSession, ticks: str, settings: MarketSettings, seed: int = 42
) -> DataFrame:
    """Read back-test episodes from quote ticks, or from the output of a replay, candle or tick job."""
    return episodes.feed_episodes(read_ticks(spark, ticks), settings, seed)


def replay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's ticks after the warm-up period into consecutive episodes."""
    return episodes.quote_episodes_with_depth(
        read_ticks(spark, table_path(data_dir, "quote_ticks"))
    )


def sampled_episode_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten random windows of each symbol's ticks, with prices and spreads rescaled."""
    return episodes.sampled_episodes(read_table(spark, data_dir, "quote_ticks"))
