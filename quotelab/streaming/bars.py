"""Streaming bar aggregation for quotes, trades, and trades joined with the order book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelab.functions.clock import DAY, MILLISECOND, SECOND, bin_start
from quotelab.functions.stats import sum_or_zero
from quotelab.functions.values import array_size_or_zero, nan_to_null
from quotelab.operators import bars
from quotelab.operators.feeds import SESSION, with_top_of_book
from quotelab.operators.joins import lookup
from quotelab.session import cached
from quotelab.sources import schemas
from quotelab.sources.store import Draft, Store
from quotelab.streaming.ordering import (
    MIN_TIMESTAMP_US,
    LATE,
    Backlog,
    with_feed_columns,
    process_in_event_order,
)
from quotelab.streaming.runner import (
    LATE_AFTER_SECONDS,
    TriggerSettings,
    commit_batches,
    with_cached_batch,
    with_deduplication,
)

QUOTE_COLUMNS = ["midprice", "spread", "bid_size", "ask_size"]


def _upsert_bars(
    updates: DataFrame, draft: Draft, keys: Sequence[str], sum_cols: Sequence[str]
) -> None:
    with cached(updates):
        if "bars" in draft:
            stored_bars = draft.history("bars").where(
                F.col("bin").between(*updates.agg(F.min("bin"), F.max("bin")).first())
            )
            updates = bars.merge_with_stored_bars(updates, stored_bars, keys, sum_cols)
        draft.upsert("bars", updates, keys)


def stream_quote_bars(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    late_after: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Upsert one-second quote bars into `bars` and route ticks received past the lateness threshold to `late`.

    All other ticks update their stored bar, regardless of the order in which files are processed.
    """
    is_late = F.expr(
        f"unix_micros(received_at) - unix_micros(ts) > {late_after * SECOND}"
    )
    last_value_aggs = [
        F.expr(
            f"max(nvl2({name}, struct(ts, tick_id, {name} AS value), NULL)) AS {name}"
        )
        for name in QUOTE_COLUMNS
    ]

    def merge_batch(ticks: DataFrame, draft: Draft) -> None:
        draft.append(LATE, ticks.where(is_late))
        updates = (
            ticks.where(~is_late)
            .select(
                "tick_id",
                "symbol",
                "ts",
                *nan_to_null(*QUOTE_COLUMNS, "volume"),
                array_size_or_zero("trades").alias("num_trades"),
            )
            .groupBy("symbol", bin_start(F.unix_micros("ts"), SECOND).alias("bin"))
            .agg(
                F.count("*").alias("ticks"),
                *last_value_aggs,
                *[sum_or_zero(name).alias(name) for name in ("volume", "num_trades")],
            )
        )
        _upsert_bars(
            updates, draft, ["symbol", "bin"], ["ticks", "volume", "num_trades"]
        )

    handler = with_deduplication("tick_id", F.unix_micros("received_at"), merge_batch)
    return commit_batches(
        pace.read(spark, source, schemas.QUOTE_TICKS), output, handler, pace
    )


def read_quote_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the current bars written by `stream_quote_bars`."""
    value_exprs = [f"{name}.value AS {name}" for name in QUOTE_COLUMNS]
    stored_bars = Store(spark, output).read("bars")
    return stored_bars.selectExpr(
        "symbol",
        "timestamp_micros(bin) AS ts",
        "ticks",
        *value_exprs,
        "volume",
        "num_trades",
    )


def stream_trade_bars(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Upsert one-second trade bars into `bars`. A late trade updates its stored bar regardless of the bar's age."""

    def merge_batch(trades: DataFrame, draft: Draft) -> None:
        _upsert_bars(
            bars.trade_bars(trades, SECOND),
            draft,
            [*SESSION, "bin"],
            bars.TRADE_SUM_COLUMNS,
        )

    trades = pace.read(spark, source, schemas.TRADE_PRINTS).drop("file_id", "side")
    return commit_batches(
        trades,
        output,
        with_deduplication("trade_id", F.col("received_us"), merge_batch),
        pace,
    )


def read_trade_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the current bars written by `stream_trade_bars`."""
    return (
        Store(spark, output)
        .read("bars")
        .selectExpr(
            "exchange",
            "symbol",
            "timestamp_micros(bin) AS ts",
            "trade_count",
            "last_trade.price AS last_price",
            "amount",
            "notional",
            "if(amount > 0, notional / amount, NULL) AS vwap",
        )
    )


def stream_replay_bars(
    spark: SparkSession,
    trades: str,
    books: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    late_after: int = LATE_AFTER_SECONDS,
    bin_ms: int = 100,
) -> StreamingQuery:
    """Join streaming trades and book snapshots into `bars`, each with the top of book as of its start time.

    Bars are written immediately and updated while rows that affect them can still arrive. Late rows go to `late`.
    While one feed is idle, the other's buffered rows are neither read nor rewritten.
    """
    bin_us = bin_ms * MILLISECOND

    def process_backlog(backlog: Backlog, draft: Draft) -> None:
        # Bars ending before the earliest new row are unaffected. If that row is after every trade, no bar changes.
        start_us = min(backlog.earliest.values(), default=-MIN_TIMESTAMP_US) - bin_us
        if start_us > backlog.latest["trades"]:
            start_us = -MIN_TIMESTAMP_US
        updated_symbols = backlog.arrived.groupBy("exchange", "symbol").agg(
            bin_start(F.min("ts_us"), bin_us).alias("since")
        )
        recent_events = backlog.rows("trades", start_us).union(
            backlog.rows("book", start_us - start_us % DAY)
        )
        affected_events = lookup(
            recent_events, updated_symbols, ["exchange", "symbol"], ["row_id"]
        )
        affected_trades = affected_events.where("feed = 'trades' AND ts_us >= since")
        updates = bars.bars_with_opening_book(
            affected_trades, affected_events.where("feed = 'book'"), bin_us
        )
        draft.upsert("bars", updates, ["exchange", "symbol", "ts"])
        if not backlog.horizon.has_moved:
            return

        snapshots = backlog.rows("book")
        watermark = F.lit(backlog.horizon.now)
        in_open_bin = F.col("ts_us") >= bin_start(watermark, bin_us)
        in_open_day = F.col("ts_us") >= bin_start(watermark, DAY)
        # Keeping the latest snapshot per combination of non-null sides retains both the latest bid and the latest ask.
        latest_snapshots = (
            snapshots.where(in_open_day & ~in_open_bin)
            .groupBy("exchange", "symbol", F.isnull("best_bid"), F.isnull("best_ask"))
            .agg(
                F.max_by(
                    F.struct(*snapshots.columns), F.struct("ts_us", "snapshot_id")
                ).alias("snapshot")
            )
        )
        backlog.keep("trades", backlog.rows("trades").where(in_open_bin).distinct())
        backlog.keep(
            "book",
            snapshots.where(in_open_bin)
            .distinct()
            .union(latest_snapshots.select("snapshot.*")),
        )

    trade_feed = with_feed_columns(
        pace.read(spark, trades, schemas.TRADE_PRINTS), "trades", "trade_id"
    )
    book_feed = with_feed_columns(
        with_top_of_book(pace.read(spark, books, schemas.BOOK_SNAPSHOTS)),
        "book",
        "snapshot_id",
    )
    events = trade_feed.unionByName(book_feed, allowMissingColumns=True)
    return commit_batches(
        events,
        output,
        with_cached_batch(
            process_in_event_order(["trades", "book"], late_after, process_backlog)
        ),
        pace,
    )
