"""Tick- and trade-level analytics: volatility, fees, spreads and the prevailing order book for each trade."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions import volatility
from quotelab.functions.clock import utc_date
from quotelab.functions.stats import sum_or_zero
from quotelab.functions.values import (
    basis_points,
    is_positive,
    array_size_or_zero,
    nan_to_null,
)
from quotelab.operators.distributions import approximate_quantiles
from quotelab.operators.feeds import SESSION, TICKS, two_sided_books, with_session_date
from quotelab.operators.joins import asof_join
from quotelab.operators.series import POSITION, Series


def realized_volatility(priced_ticks: DataFrame, series: Series = TICKS) -> DataFrame:
    """Add the three volatility estimates that agents observe. Ticks must be deduplicated and have a valid midprice.

    `realized_vol` is annualised from log returns, `warm_vol` is the same but zero during warm-up, and `diff_vol`
    is the standard deviation of price differences. `prices` is the number of prices in the window.
    """

    def add_estimates(df: DataFrame, window: WindowSpec) -> DataFrame:
        price_changes = df.withColumn(
            "previous", F.lag("midprice").over(window)
        ).selectExpr(
            "*",
            "ln(midprice / previous) AS log_return",
            "midprice - previous AS difference",
            f"int(least({POSITION} + 1, {volatility.PRICE_WINDOW})) AS prices",
        )
        annualised_vol = (
            volatility.ANNUALISATION_FACTOR
            * volatility.price_change_stddev("log_return", window)
        )
        return price_changes.withColumns(
            {
                "realized_vol": F.coalesce(
                    annualised_vol, F.lit(volatility.FIRST_TICK_VOLATILITY)
                ),
                "diff_vol": F.coalesce(
                    volatility.price_change_stddev("difference", window), F.lit(0.0)
                ),
            }
        )

    return series.rolling(
        priced_ticks, volatility.PRICE_WINDOW - 1, add_estimates
    ).selectExpr(
        *priced_ticks.columns,
        "prices",
        "realized_vol",
        f"if(prices >= {volatility.MIN_WARMUP_PRICES}, realized_vol, 0D) AS warm_vol",
        "diff_vol",
    )


def volatility_z_scores(ticks: DataFrame) -> DataFrame:
    """Compute the rolling z-score of each tick's vendor-supplied volatility, per symbol."""

    def add_z_score(df: DataFrame, window: WindowSpec) -> DataFrame:
        return volatility.with_z_score(df, "volatility", window)

    valid_ticks = (
        ticks.select("tick_id", "symbol", "ts", "volatility")
        .dropna(subset="volatility")
        .distinct()
    )
    return (
        TICKS.fitted(ticks)
        .rolling(valid_ticks, volatility.Z_WINDOW - 1, add_z_score)
        .drop(POSITION)
    )


def daily_trade_fees(ticks: DataFrame, fee_rate: float = 0.0001) -> DataFrame:
    """Aggregate the size, notional and fees of the trades nested in the ticks, per symbol and day.

    Each array is reduced to four values within its row, so large arrays are neither exploded nor shuffled.
    """
    priced_trades = F.expr(
        "filter(trades, trade -> nanvl(trade.size * trade.price, NULL) IS NOT NULL)"
    )
    tick_totals = ticks.withColumn("priced", priced_trades).select(
        "tick_id",
        "symbol",
        utc_date(F.unix_micros("ts")).alias("session_date"),
        array_size_or_zero("trades").alias("entries"),
        array_size_or_zero("priced").alias("priced_entries"),
        F.expr("aggregate(priced, 0D, (sum, trade) -> sum + trade.size) AS total_size"),
        F.expr(
            "aggregate(priced, 0D, (sum, trade) -> sum + trade.size * trade.price) AS notional"
        ),
    )
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("entries", "priced_entries", "total_size", "notional")
    ]
    return (
        tick_totals.distinct()
        .groupBy("symbol", "session_date")
        .agg(F.count("*").alias("ticks"), *sums)
        .withColumn("fees", fee_rate * F.col("notional"))
        .withColumn("vwap", F.expr("if(total_size > 0, notional / total_size, NULL)"))
    )


def spread_quantiles(
    ticks: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Compute approximate quantiles of each symbol's spread in basis points."""
    spreads = (
        ticks.where(is_positive("midprice"))
        .dropna(subset="spread")
        .select(
            "tick_id",
            "symbol",
            basis_points(F.col("spread"), F.col("midprice")).alias("spread_bps"),
        )
        .distinct()
    )
    return approximate_quantiles(
        spreads, ["symbol"], "spread_bps", probabilities, count_as="ticks"
    )


def with_prevailing_book(trades: DataFrame, books: DataFrame) -> DataFrame:
    """As-of join each trade to the latest two-sided book in its session, and add its offset from the midprice."""
    deduped_trades = (
        with_session_date(trades)
        .select("trade_id", *SESSION, "ts_us", *nan_to_null("price"))
        .distinct()
    )
    raw_inputs = with_session_date(trades), with_session_date(books)
    joined = asof_join(
        deduped_trades,
        two_sided_books(books),
        SESSION,
        "ts_us",
        "snapshot_id",
        "book",
        sized_by=raw_inputs,
    )
    midprice = F.expr("(book.best_bid + book.best_ask) / 2")
    return joined.select(
        "trade_id",
        "exchange",
        "symbol",
        F.timestamp_micros("ts_us").alias("ts"),
        "book.snapshot_id",
        F.expr("ts_us - book.ts_us AS book_age_us"),
        midprice.alias("midprice"),
        basis_points(F.expr("book.best_ask - book.best_bid"), midprice).alias(
            "spread_bps"
        ),
        basis_points(F.col("price") - midprice, midprice).alias("offset_bps"),
    )
