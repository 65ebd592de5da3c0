"""Build and profile the replay tables used by backtests."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.clock import MILLISECOND
from quotelab.operators import bars, candles, replay
from quotelab.operators.feeds import SESSION
from quotelab.session import scratch_path
from quotelab.sources import files, schemas
from quotelab.sources.reporting import reported
from quotelab.sources.store import Draft, Store
from quotelab.sources.tables import read_input, read_tables, table_path, table_paths


def write_sessions(
    draft: Draft,
    df: DataFrame,
    folder_per_symbol: bool = False,
    keys_from: str | None = None,
) -> None:
    """Upsert trade-and-book rows into the `replay` dataset by session.

    By default, data is partitioned by exchange and date and sorted by symbol. Single-session reads can then prune
    other partitions and row groups, and thinly traded symbols don't each produce a small file.
    """
    partition_cols = (
        replay.STORAGE_SORT_KEYS if folder_per_symbol else replay.STORAGE_SORT_KEYS[:-1]
    )
    draft.upsert(
        "replay", df, SESSION, partition_by=partition_cols, keys_from=keys_from
    )


def read_session(
    spark: SparkSession, output: str, exchange: str, symbol: str, day: date
) -> DataFrame:
    """Read the stored replay rows for one exchange, symbol and UTC date."""
    session_filter = (
        (F.col("exchange") == exchange)
        & (F.col("symbol") == symbol)
        & (F.col("session_date") == day)
    )
    return Store(spark, output).read("replay").where(session_filter)


def _read_feed(
    spark: SparkSession, path: str, table: str, file_format: str
) -> DataFrame:
    """Read a feed from plain files or from the output directory of an import job."""
    if file_format == "parquet":
        return read_input(spark, path, table)
    return files.reader(spark, file_format, schemas.TABLES[table]).load(path)


def build_trade_book_replay(
    spark: SparkSession,
    trades: str,
    books: str,
    output: str,
    bin_ms: int = 100,
    file_format: str = "parquet",
    folder_per_symbol: bool = False,
) -> DataFrame:
    """Build the `replay` dataset from trades and book snapshots, upserting by session."""
    feeds = _read_feed(spark, trades, "trade_prints", file_format), _read_feed(
        spark, books, "book_snapshots", file_format
    )
    df = replay.trade_book_replay(*feeds, bin_ms * MILLISECOND)
    with Store(spark, output).commit() as draft, reported(
        df, replay.profile_aggregates(), draft
    ) as observed:
        write_sessions(draft, observed, folder_per_symbol)
    return draft.read("replay")


def build_quote_replay(
    spark: SparkSession,
    ticks: str,
    output: str,
    step_ms: int = 1000,
    tick_size: float = 0.01,
) -> DataFrame:
    """Build the `replay` dataset from quote ticks, upserting by symbol.

    The table grows by adding symbols, so files are sorted by symbol rather than partitioned by it.
    """
    ticks_df = spark.read.schema(schemas.QUOTE_TICKS).parquet(ticks)
    df = replay.quote_replay(
        ticks_df, step_ms * MILLISECOND, tick_size
    ).sortWithinPartitions("symbol", "ts")
    agg_exprs = replay.profile_aggregates(volatility="vol_rolling")
    with Store(spark, output).commit() as draft, reported(
        df, agg_exprs, draft
    ) as observed:
        draft.upsert("replay", observed, ["symbol"])
    return draft.read("replay")


def trade_book_replay_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 100 ms replay table from all trades and book snapshots."""
    trades, books = table_paths(data_dir, "trade_prints", "book_snapshots")
    return build_trade_book_replay(
        spark, trades, books, scratch_path(spark, "replay")
    ).drop("session_date")


def quote_replay_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-second replay table from all quote ticks."""
    return build_quote_replay(
        spark, table_path(data_dir, "quote_ticks"), scratch_path(spark, "quote-replay")
    )


def bar_vwap_or_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled one-second bars priced at VWAP, falling back to the midprice for bars with no trades."""
    return bars.vwap_bars(
        *read_tables(spark, data_dir, "trade_prints", "book_snapshots")
    )


def replay_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile coverage, price range, spread and volatility per symbol for each of the three replay sources."""
    trades, books, ticks, klines = read_tables(
        spark, data_dir, "trade_prints", "book_snapshots", "quote_ticks", "kline_bars"
    )
    feeds = {
        "trade_book": (
            replay.trade_book_replay(trades, books),
            replay.profile_aggregates(),
        ),
        "quotes": (
            replay.quote_steps(ticks),
            replay.profile_aggregates(volatility="vol_rolling"),
        ),
        "klines": (
            candles.features(candles.get_latest_candles(candles.decode(klines))),
            replay.profile_aggregates(time="open_ts"),
        ),
    }
    profiles = [
        df.groupBy(F.lit(feed).alias("feed"), "symbol").agg(*agg_exprs)
        for feed, (df, agg_exprs) in feeds.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
