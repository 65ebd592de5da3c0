"""Split recorded ticks into episodes for backtesting and training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.clock import MINUTE
from quotelab.functions.draws import RandomGenerator
from quotelab.functions.values import is_positive, array_size_or_zero, nan_to_null
from quotelab.operators.feeds import (
    DEFAULT_SIZE,
    SESSION,
    TICKS,
    tradable_ticks,
    with_defaults,
)
from quotelab.operators.series import POSITION, Series
from quotelab.settings import MarketSettings

# A replay table has one row per time bin, and bins are at least one millisecond wide.
SESSION_BINS = Series(SESSION, ["ts"], slice_width=5 * MINUTE)


def split_into_episodes(
    ticks: DataFrame, series: Series, length: int, warmup: int
) -> DataFrame:
    """Drop the warm-up rows of each series and assign the remaining rows an `episode` and step `t`."""
    return (
        series.number(ticks)
        .where(f"{POSITION} >= {warmup}")
        .selectExpr(
            *series.keys,
            f"({POSITION} - {warmup}) div {length} AS episode",
            f"int(({POSITION} - {warmup}) % {length}) AS t",
            *[name for name in ticks.columns if name not in series.keys],
        )
    )


def quote_episodes(
    ticks: DataFrame, length: int = 1000, warmup: int = 100
) -> DataFrame:
    """Build episodes per symbol, keeping only the prices needed for a backtest."""
    return split_into_episodes(
        tradable_ticks(ticks), TICKS.fitted(ticks), length, warmup
    )


def quote_episodes_with_depth(
    ticks: DataFrame, length: int = 1000, warmup: int = 100
) -> DataFrame:
    """Build episodes per symbol with sizes and trade counts, using defaults if the feed has none."""
    default_size = F.lit(DEFAULT_SIZE)
    ticks_with_defaults = with_defaults(
        ticks, {"bid_size": default_size, "ask_size": default_size, "trades": F.array()}
    )
    depth_cols = [
        *nan_to_null("bid_size", "ask_size"),
        array_size_or_zero("trades").alias("num_trades"),
    ]
    return split_into_episodes(
        tradable_ticks(ticks_with_defaults, *depth_cols),
        TICKS.fitted(ticks),
        length,
        warmup,
    )


def session_episodes(
    replay: DataFrame, length: int = 1000, warmup: int = 50
) -> DataFrame:
    """Build episodes for each session of a trade-and-book replay table."""
    valid_bins = replay.where(is_positive("midprice", "spread")).select(
        *SESSION, "ts", "midprice", "spread"
    )
    return split_into_episodes(valid_bins, SESSION_BINS, length, warmup)


def sampled_episodes(
    ticks: DataFrame,
    count: int = 10,
    length: int = 1000,
    warmup: int = 100,
    mid_range: tuple[float, float] = (0.8, 1.2),
    spread_range: tuple[float, float] = (0.5, 1.5),
    seed: int = 42,
) -> DataFrame:
    """Sample random, possibly overlapping windows of each symbol's ticks and rescale their prices and spreads.

    A symbol with too few ticks for a full window uses all but its last `warmup` ticks. A window spans at most
    two blocks of `length` rows, which turns the range join into an equi-join on small groups.
    """
    valid_ticks = tradable_ticks(ticks)
    rng = RandomGenerator(seed, "symbol", "episode")
    num_offsets = F.col("size") - (warmup + length)
    windows = (
        valid_ticks.groupBy("symbol")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > warmup)
        .selectExpr("*", f"explode(sequence(0L, {count - 1}L)) AS episode")
        .withColumns(
            {
                "start_pos": F.when(
                    num_offsets > 0, warmup + F.floor(num_offsets * rng.unit("start"))
                ).otherwise(0),
                "mid_mult": rng.uniform("mid", *mid_range),
                "spread_mult": rng.uniform("spread", *spread_range),
            }
        )
        .withColumn(
            "last_pos", F.expr(f"start_pos + least({length}, size - {warmup}) - 1")
        )
        .selectExpr(
            "*",
            f"explode(sequence(start_pos div {length}, last_pos div {length})) AS block",
        )
    )
    return (
        TICKS.fitted(ticks)
        .number(valid_ticks)
        .withColumn("block", F.expr(f"{POSITION} div {length}"))
        .join(windows, ["symbol", "block"])
        .where(f"{POSITION} BETWEEN start_pos AND last_pos")
        .selectExpr(
            "symbol",
            "episode",
            f"int({POSITION} - start_pos) AS t",
            "start_pos",
            "tick_id",
            "mid_mult",
            "spread_mult",
            "midprice * mid_mult AS midprice",
            "spread * spread_mult AS spread",
        )
    )


def feed_episodes(
    ticks: DataFrame, settings: MarketSettings, seed: int = 42
) -> DataFrame:
    """Build episodes per symbol for the configured feed, keeping only the columns needed for a backtest."""
    episode_kwargs = {"length": settings.episode_length, "warmup": settings.warmup}
    match settings.feed:
        case "recorded":
            episodes = quote_episodes(ticks, **episode_kwargs)
        case "sampled":
            episodes = sampled_episodes(ticks, **episode_kwargs, seed=seed)
        case unknown:
            raise ValueError(f"unknown feed {unknown!r}; choose recorded or sampled")
    return episodes.select("symbol", "episode", "t", "midprice", "spread")
