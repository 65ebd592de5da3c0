"""Resample trades and order books to a common grid of time bins.

Both feeds are first aggregated to at most one row per bin. Windows over those rows are partitioned by session, so
partition size is bounded by the number of bins in a day, regardless of an instrument's raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.clock import SECOND, bin_start, next_bin_start
from quotelab.functions.stats import last_non_null, expanding_window, sum_or_zero
from quotelab.functions.values import nan_to_null
from quotelab.operators.feeds import (
    SESSION,
    TOP_OF_BOOK,
    with_session_date,
    with_top_of_book,
)
from quotelab.operators.joins import lookup
from quotelab.session import fan_out

TRADE_SUM_COLUMNS = ["trade_count", "amount", "notional"]
MAX_SEQUENCE_LENGTH = 65_536


def trade_bars(
    trades: DataFrame,
    bin_us: int,
    keys: Sequence[str] = tuple(SESSION),
    min_tasks: int = 1,
) -> DataFrame:
    """Deduplicate trades and aggregate them by session and bin; `bin` is the bin start in microseconds.

    Deduplication needs many times the trades' shuffle size in memory, so callers can raise `min_tasks` to spread it.
    """
    df = with_session_date(trades).select(
        *keys, "trade_id", "ts_us", *nan_to_null("price", "amount")
    )
    deduplicated = (
        fan_out(df, "trade_id", "ts_us", at_least=min_tasks) if min_tasks > 1 else df
    ).distinct()
    return deduplicated.groupBy(
        *keys, bin_start(F.col("ts_us"), bin_us).alias("bin")
    ).agg(
        F.expr("count(*) AS trade_count"),
        sum_or_zero("amount").alias("amount"),
        sum_or_zero("amount * price").alias("notional"),
        F.expr(
            "max(if(price IS NULL, NULL, struct(ts_us, trade_id, price))) AS last_trade"
        ),
    )


def book_bars(books: DataFrame, bin_us: int) -> DataFrame:
    """Return the snapshot count and last non-null best bid and ask for each session and bin with snapshots."""
    quotes = (
        with_top_of_book(with_session_date(books))
        .select(*SESSION, "snapshot_id", "ts_us", *TOP_OF_BOOK)
        .distinct()
    )
    last_values = [
        last_non_null(name, "ts_us", "snapshot_id").alias(name) for name in TOP_OF_BOOK
    ]
    by_bin = quotes.groupBy(*SESSION, bin_start(F.col("ts_us"), bin_us).alias("bin"))
    return by_bin.agg(F.count("*").alias("snapshots"), *last_values)


def merge_with_stored_bars(
    new: DataFrame, stored: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each new bar with the latest `version` of the stored bar that has the same key, if any.

    Columns in `sum_cols` are summed, and the rest take the maximum. Stored bars with other keys are not shuffled.
    """

    def new_value_sql(name: str) -> str:
        return f"max({name}) FILTER (WHERE version IS NULL)"

    matched = lookup(stored, new.select(*keys), keys, ["version"], "left_semi")
    return (
        new.unionByName(matched, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[
                F.expr(
                    f"{new_value_sql(name)} + coalesce(max_by({name}, version), 0) AS {name}"
                )
                for name in sum_cols
            ],
            *[
                F.max(name).alias(name)
                for name in new.columns
                if name not in (*keys, *sum_cols)
            ],
        )
        .select(*new.columns)
    )


def build_timeline(
    trades: DataFrame, quotes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of trade bars and book updates, and a per-session window ordered by bin, book updates first."""
    timeline = trades.unionByName(quotes, allowMissingColumns=True)
    return timeline, Window.partitionBy(*keys).orderBy(
        "bin", F.asc_nulls_first("trade_count")
    )


def forward_fill(names: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    frame = expanding_window(window)
    return {name: F.last(name, ignorenulls=True).over(frame) for name in names}


def explode_bins(
    df: DataFrame, first_bin: str, last_bin: str, bin_us: int
) -> DataFrame:
    """Explode each row into one row per bin start `at` in an inclusive range, in two stages to limit array size."""
    stride = MAX_SEQUENCE_LENGTH * bin_us
    return (
        df.where(f"{last_bin} >= {first_bin}")
        .selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin}, {stride}L)) AS start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least({last_bin}, start + {stride - 1}L), {bin_us}L)) AS at",
        )
        .drop("start")
    )


def fill_empty_bins(df: DataFrame, bin_us: int) -> DataFrame:
    """Fill gaps by repeating each row from `bin` through `until`, with zero trade totals in the added bins."""
    trade_totals = {
        name: F.expr(f"if(at = bin, coalesce({name}, 0), 0)")
        for name in TRADE_SUM_COLUMNS
    }
    exploded = explode_bins(df, "bin", "until", bin_us)
    return exploded.withColumns({**trade_totals, "ts": F.timestamp_micros("at")}).drop(
        "bin", "until", "at"
    )


def book_at_bin_start(
    quotes: DataFrame, bin_us: int, names: Sequence[str]
) -> DataFrame:
    """For each session and bin start, return each column's last non-null value since the previous bin start."""
    effective_bin = next_bin_start(F.col("ts_us"), bin_us).alias("bin")
    last_values = [
        last_non_null(name, "ts_us", "snapshot_id").alias(name) for name in names
    ]
    return with_session_date(quotes).groupBy(*SESSION, effective_bin).agg(*last_values)


def vwap_bars(trades: DataFrame, books: DataFrame, bin_us: int = SECOND) -> DataFrame:
    """Build gap-filled bars from each session's first trade to its last, priced at VWAP with a midprice fallback."""
    mids = with_top_of_book(books).withColumn(
        "midprice", F.expr("(best_bid + best_ask) / 2")
    )
    timeline, window = build_timeline(
        trade_bars(trades, bin_us),
        book_at_bin_start(mids, bin_us, ["midprice"]),
        SESSION,
    )
    trade_bin = F.expr("if(trade_count IS NULL, NULL, bin)")
    session_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = timeline.withColumns(
        {
            **forward_fill(["midprice"], window),
            "first_trade": F.min(trade_bin).over(session_frame),
            "until": F.least(
                F.lead("bin").over(window) - bin_us,
                F.max(trade_bin).over(session_frame),
            ),
        }
    )
    return fill_empty_bins(intervals.where("bin >= first_trade"), bin_us).selectExpr(
        "exchange",
        "symbol",
        "ts",
        "trade_count",
        "amount",
        "notional",
        "if(trade_count > 0, last_trade.price, NULL) AS last_price",
        "midprice",
        "if(amount > 0, notional / amount, midprice) AS price",
    )


def bars_with_opening_book(
    trades: DataFrame, quotes: DataFrame, bin_us: int
) -> DataFrame:
    """Return a bar for each bin with trades, with the best bid and ask as of the bin start."""
    timeline, window = build_timeline(
        trade_bars(trades, bin_us),
        book_at_bin_start(quotes, bin_us, TOP_OF_BOOK),
        SESSION,
    )
    return (
        timeline.withColumns(forward_fill(TOP_OF_BOOK, window))
        .where("trade_count IS NOT NULL")
        .selectExpr(
            "exchange",
            "symbol",
            "timestamp_micros(bin) AS ts",
            "amount",
            "notional",
            *TOP_OF_BOOK,
            "(best_bid + best_ask) / 2 AS midprice",
        )
    )
