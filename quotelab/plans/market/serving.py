"""Serving layer: a catalog of named feeds for backtests, and bucketed bar tables for shuffle-free joins."""

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.clock import MILLISECOND
from quotelab.operators import bars, candles, replay
from quotelab.operators.feeds import SESSION
from quotelab.plans.market.candles import read_candles
from quotelab.session import SHUFFLE_PARTITIONS_CONF, scratch_path
from quotelab.sources.buckets import BucketLayout, read_bucketed, write_bucketed
from quotelab.sources.folders import Folder
from quotelab.sources.shelf import FeedCatalog
from quotelab.sources.store import read_dataset
from quotelab.sources.tables import read_input, table_paths

# Including the bin in the key avoids skew by spreading a high-volume symbol across all buckets.
BAR_KEY = ["exchange", "symbol", "bin"]


def shelve_feeds(
    spark: SparkSession,
    shelf: str,
    trades: str | None = None,
    books: str | None = None,
    ticks: str | None = None,
    fetched: str | None = None,
) -> None:
    """Build the `trade_book`, `quotes` and `klines` feeds in the catalog at `shelf`, skipping any without input."""
    if bool(trades) != bool(books):
        raise ValueError("trades and books make one feed together")
    feeds = {}
    if trades:
        raw_dfs = read_input(spark, trades, "trade_prints"), read_input(
            spark, books, "book_snapshots"
        )
        feeds["trade_book"] = replay.trade_book_replay(*raw_dfs).withColumnRenamed(
            "trades", "num_trades"
        )
    if ticks:
        feeds["quotes"] = replay.quote_steps(read_input(spark, ticks, "quote_ticks"))
    if fetched:
        features_df = candles.features(
            candles.get_latest_candles(read_candles(spark, fetched))
        )
        feeds["klines"] = features_df.withColumnsRenamed(
            {"open_ts": "ts", "trade_count": "num_trades"}
        )
    for name, df in feeds.items():
        FeedCatalog(spark, shelf).add(name, df)


def add_feed(spark: SparkSession, shelf: str, name: str, source: str) -> None:
    """Register a feed from a job's replay or ticks output, or Parquet with `symbol`, `ts`, `midprice` and `spread`."""
    FeedCatalog(spark, shelf).add(name, read_dataset(spark, source, "ticks", "replay"))


def read_feed(
    spark: SparkSession,
    shelf: str,
    name: str,
    symbols: Sequence[str] | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read a named feed's ticks, optionally filtered by symbol and UTC date. Non-matching files are pruned."""
    return FeedCatalog(spark, shelf).read(name, symbols, days)


def _bar_table(spark: SparkSession, output: str, name: str) -> tuple[str, str]:
    """Return the table's Spark catalog name, which is unique per output directory, and its path."""
    path = f"{Folder(spark, output).qualified}/{name}"
    return f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}", path


def store_bucketed_bars(
    spark: SparkSession,
    trades: str,
    books: str,
    output: str,
    bin_ms: int = 100,
    buckets: int | None = None,
) -> None:
    """Write identically bucketed `trade_bars` and `book_bars` tables to a new directory.

    The bucket count defaults to the number of shuffle partitions.
    """
    layout = BucketLayout(
        BAR_KEY,
        buckets or int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
        ["session_date"],
    )
    trade_bars = bars.trade_bars(
        read_input(spark, trades, "trade_prints"), bin_ms * MILLISECOND
    )
    tables = {
        "trade_bars": trade_bars.selectExpr(
            *SESSION, "bin", *bars.TRADE_SUM_COLUMNS, "last_trade.price AS last_price"
        ),
        "book_bars": bars.book_bars(
            read_input(spark, books, "book_snapshots"), bin_ms * MILLISECOND
        ),
    }
    for name, df in tables.items():
        write_bucketed(df, *_bar_table(spark, output, name), layout)


def join_bucketed_bars(
    spark: SparkSession,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Full outer join the stored trade and book bars for a UTC date range, with one row per bin in either table.

    Other date partitions are pruned, and the join needs no shuffle: each task merges one bucket from both tables.
    """
    trade_bars, book_bars = (
        read_bucketed(spark, *_bar_table(spark, output, name))
        .where(
            f"session_date BETWEEN DATE '{first_day.isoformat()}' AND DATE '{last_day.isoformat()}'"
        )
        .drop("session_date")
        for name in ("trade_bars", "book_bars")
    )
    joined = trade_bars.join(book_bars, BAR_KEY, "full").fillna(
        0, [*bars.TRADE_SUM_COLUMNS, "snapshots"]
    )
    return joined.withColumn("bin", F.timestamp_micros("bin")).withColumnRenamed(
        "bin", "ts"
    )


def named_feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three replay feeds in a catalog, then read them back by name and union them in a common tick schema."""
    catalog = FeedCatalog(spark, root := scratch_path(spark, "shelf"))
    shelve_feeds(
        spark,
        root,
        *table_paths(
            data_dir, "trade_prints", "book_snapshots", "quote_ticks", "kline_bars"
        ),
    )
    return reduce(DataFrame.union, map(catalog.read, catalog.names()))


def bucketed_bar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 100 ms trade and book bars as bucketed tables and join them without a shuffle."""
    output = scratch_path(spark, "bucketed-bars")
    store_bucketed_bars(
        spark, *table_paths(data_dir, "trade_prints", "book_snapshots"), output
    )
    return join_bucketed_bars(spark, output)
