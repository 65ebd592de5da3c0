"""Type conversion, validation and deduplication of raw market data feeds.

Rows are projected to the columns a job needs before deduplication, so partial aggregation removes duplicates before
the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions import ladders
from quotelab.functions.clock import utc_date
from quotelab.functions.values import is_positive, nan_to_null
from quotelab.operators.series import Series

SESSION = ["exchange", "symbol", "session_date"]
TOP_OF_BOOK = ["best_bid", "bid_size", "best_ask", "ask_size"]
DEFAULT_SIZE = 100.0
TICKS = Series(["symbol"], ["ts", "tick_id"])


def with_session_date(df: DataFrame) -> DataFrame:
    return df.withColumn("session_date", utc_date(F.col("ts_us")))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def _is_malformed(id_column: str) -> Column:
    """Check whether the ID or any session key column is null, as happens with corrupt CSV records."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in (id_column, *SESSION)))


def _taker_side() -> Column:
    side = F.lower(F.trim("side"))
    return F.when(side.isin("buy", "sell"), side).otherwise("unknown").alias("side")


def validated_trades(trades: DataFrame) -> DataFrame:
    """Return typed, deduplicated trades with their notional value and a validation `status`."""
    status = (
        F.when(_is_malformed("trade_id"), "malformed")
        .when(~is_positive("price"), "bad_price")
        .when(~is_positive("amount"), "bad_amount")
        .otherwise("ok")
    )
    return (
        with_session_date(trades)
        .select(
            "trade_id",
            "exchange",
            "symbol",
            F.timestamp_micros("ts_us").alias("ts"),
            "session_date",
            _taker_side(),
            *nan_to_null("price", "amount"),
        )
        .distinct()
        .withColumns({"notional": F.expr("price * amount"), "status": status})
    )


def validated_ticks(ticks: DataFrame) -> DataFrame:
    """Return deduplicated ticks with their best bid, best ask and a validation `status`."""
    session_date = utc_date(F.unix_micros("ts")).alias("session_date")
    return (
        ticks.select(
            "tick_id", "symbol", "ts", session_date, *nan_to_null("midprice", "spread")
        )
        .distinct()
        .selectExpr(
            "*",
            "midprice - spread / 2 AS best_bid",
            "midprice + spread / 2 AS best_ask",
            """CASE WHEN midprice IS NULL OR midprice <= 0 THEN 'bad_price'
                    WHEN spread IS NULL OR spread < 0 THEN 'bad_spread'
                    ELSE 'ok' END AS status""",
        )
    )


def with_top_of_book(books: DataFrame) -> DataFrame:
    """Replace the price ladders with the best price and size of each side, or null if that side is invalid."""
    best_levels = books.withColumns(
        {"bids": ladders.best_level("bids"), "asks": ladders.best_level("asks")}
    )
    return best_levels.selectExpr(
        "* EXCEPT (bids, asks)",
        "bids[0] AS best_bid",
        "bids[1] AS bid_size",
        "asks[0] AS best_ask",
        "asks[1] AS ask_size",
    )


def book_tops(books: DataFrame) -> DataFrame:
    """Return deduplicated snapshots with their top of book, the depth of each side and a validation `status`."""
    depths = {
        "bid_levels": ladders.level_count("bids"),
        "ask_levels": ladders.level_count("asks"),
    }
    top_df = with_top_of_book(with_session_date(books).withColumns(depths))
    ts = F.timestamp_micros("ts_us").alias("ts")
    status = F.when(_is_malformed("snapshot_id"), "malformed").otherwise("ok")
    return (
        top_df.select("snapshot_id", *SESSION, ts, *TOP_OF_BOOK, *depths)
        .distinct()
        .withColumn("status", status)
    )


def vendor_lines(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Union typed trade and book records, keyed by `file_id` and `line_no`. The other feed's columns are null."""
    common_cols = [
        "file_id",
        "line_no",
        "exchange",
        "symbol",
        F.timestamp_micros("ts_us").alias("ts"),
    ]
    trade_df = trades.select(
        F.lit("trades").alias("feed"),
        *common_cols,
        _taker_side(),
        *nan_to_null("price", "amount"),
    )
    book_df = with_top_of_book(books).select(
        F.lit("book").alias("feed"), *common_cols, *TOP_OF_BOOK
    )
    return trade_df.unionByName(book_df, allowMissingColumns=True)


def two_sided_books(books: DataFrame) -> DataFrame:
    """Return the last snapshot with both a best bid and a best ask for each session and timestamp."""
    book_expr = "if(best_bid IS NULL OR best_ask IS NULL, NULL, struct(snapshot_id, best_bid, best_ask))"
    return (
        with_top_of_book(with_session_date(books))
        .groupBy(*SESSION, "ts_us")
        .agg(F.expr(f"max({book_expr}) AS book"))
        .where("book IS NOT NULL")
        .select(*SESSION, "ts_us", "book.*")
    )


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return deduplicated ticks with a positive midprice."""
    return (
        ticks.where(is_positive("midprice"))
        .select("tick_id", "symbol", "ts", "midprice")
        .distinct()
    )


def tradable_ticks(ticks: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return deduplicated ticks with a positive midprice and spread."""
    valid_ticks = ticks.where(is_positive("midprice", "spread"))
    return valid_ticks.select(
        "tick_id", "symbol", "ts", "midprice", "spread", *extra_cols
    ).distinct()
