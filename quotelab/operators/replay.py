"""Replay tables: feeds resampled to a fixed interval, with returns, volatility and order book imbalance."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.clock import DAY, MILLISECOND, SECOND, bin_start, next_bin_start
from quotelab.functions.stats import (
    before,
    last_non_null,
    expanding_window,
    rolling_window,
)
from quotelab.functions.values import basis_points, array_size_or_zero, nan_to_null
from quotelab.functions.volatility import simple_return
from quotelab.operators import bars
from quotelab.operators.feeds import (
    SESSION,
    TICKS,
    TOP_OF_BOOK,
    with_session_date,
    with_top_of_book,
)
from quotelab.operators.joins import lookup
from quotelab.operators.series import (
    POSITION,
    SLICE,
    Series,
    latest,
    running_max,
    running_sum,
    upcoming,
)
from quotelab.session import fan_out, materialize

# Volatility is the sample standard deviation of the last 20 returns. The two replay tables use different
# annualisation factors, and different epsilons in the imbalance denominator.
VOLATILITY_WINDOW = 20
TRADE_BOOK_ANNUALISATION_FACTOR = math.sqrt(252 * 86_400)
QUOTE_ANNUALISATION_FACTOR = math.sqrt(252)
TRADE_BOOK_DEPTH_EPSILON = 1e-8
QUOTE_DEPTH_EPSILON = 1e-6

# Exclude snapshots in the book feed's last bin, which would only take effect after the feed has ended.
IS_EFFECTIVE_BIN = "trade_count IS NOT NULL OR bin <= book_end"

# Target rows per task, applied first to the input trades and then to the output bins.
ROWS_PER_TASK = 400_000

BINS_PER_TASK = 1_000_000
STEPS_PER_SLICE = 86_400
STORAGE_SORT_KEYS = ["exchange", "session_date", "symbol"]
TRADE_BOOK_COLUMNS = """
    ts midprice spread best_bid best_ask bid_size ask_size trades amount notional ret volatility imbalance
""".split()
QUOTE_FEATURES = """
    midprice spread best_bid best_ask bid_size ask_size traded_vol vwap_step ret vol_rolling imbalance
    depth_at_best num_trades
""".split()


def imbalance(epsilon: float) -> Column:
    return F.expr(f"try_divide(bid_size - ask_size, bid_size + ask_size + {epsilon:e})")


def round_to_tick(column: str, tick_size: float) -> Column:
    """Round a column to the nearest multiple of the tick size, using half-even rounding."""
    return F.rint(F.col(column) / tick_size) * tick_size


def trade_book_replay(
    trades: DataFrame,
    books: DataFrame,
    bin_us: int = 100 * MILLISECOND,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Resample trades and books to one row per session and bin, starting at the first two-sided book.

    Each bin contains the book as of its start and the trades within it. Bins cover the time range of either
    feed; if trades begin after the book feed ends, the gap is not filled. `also_by` lists additional grouping
    columns present in both inputs.

    Empty bins are filled after the last shuffle, and each output partition is sorted by `STORAGE_SORT_KEYS`. A task
    processes at most `BINS_PER_TASK` bins of a session at once, so days with more bins are split into blocks. The
    timestamps of both feeds are scanned once up front to scale the task count to the output size.
    """
    keys = [*also_by, *STORAGE_SORT_KEYS]
    num_trade_tasks, num_bin_tasks = (
        math.ceil((count or 0) / ROWS_PER_TASK)
        for count in _extent(trades, books, keys, bin_us)
    )
    trade_bars = bars.trade_bars(trades, bin_us, keys, num_trade_tasks)
    timeline, window = bars.build_timeline(
        trade_bars, _book_bins(books, bin_us, keys), keys
    )
    if DAY <= BINS_PER_TASK * bin_us:
        features = _bin_features(
            _session_spans(
                _repartition_by_range(timeline, keys, num_bin_tasks), window, bin_us
            ),
            keys,
            bin_us,
        )
    else:
        blocks = _split_into_blocks(
            _spans_by_slice(timeline, keys, bin_us), keys, bin_us, num_bin_tasks
        )
        features = _bin_features(blocks, [*keys, "block"], bin_us).where(
            "unix_micros(ts) >= own_from"
        )
    return features.selectExpr(*also_by, *SESSION, *TRADE_BOOK_COLUMNS)


def _extent(
    trades: DataFrame, books: DataFrame, keys: Sequence[str], bin_us: int
) -> Row:
    """Return the total trade count and the approximate number of bins spanned, summed over all sessions."""
    trade_times, book_times = (
        with_session_date(feed).select(*keys, "ts_us") for feed in (trades, books)
    )
    event_times = trade_times.selectExpr("*", "1 AS trades").union(
        book_times.selectExpr("*", "0")
    )
    bin_count = F.expr(f"(max(ts_us) - min(ts_us)) div {bin_us} + 1 AS bins")
    return (
        event_times.groupBy(*keys)
        .agg(F.expr("sum(trades) AS trades"), bin_count)
        .agg(F.sum("trades"), F.sum("bins"))
        .first()
    )


def _repartition_by_range(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Range-partition by `keys`, with an explicit partition count for large outputs.

    Adaptive query execution only sees the size before empty bins are filled, so it sizes small outputs only.
    """
    if num_tasks <= 1:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _spans(timeline: DataFrame, bin_us: int) -> DataFrame:
    """Add `until`, the last bin each row covers, and drop rows missing either side of the book."""
    last_bin_before_next = F.col("next_bin") - bin_us
    span_end = F.when(
        F.col("traded"), F.coalesce(last_bin_before_next, F.greatest("bin", "book_end"))
    ).otherwise(F.least(last_bin_before_next, "book_end"))
    return timeline.withColumn("until", span_end).dropna(
        subset=["best_bid", "best_ask"]
    )


def _session_spans(timeline: DataFrame, window: WindowSpec, bin_us: int) -> DataFrame:
    session_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timeline = timeline.withColumn(
        "book_end", F.max("own_bin").over(session_window)
    ).where(IS_EFFECTIVE_BIN)
    span_inputs = {
        "next_bin": F.lead("bin").over(window),
        "traded": F.count("trade_count").over(expanding_window(window)) > 0,
    }
    timeline = timeline.withColumns(
        {**bars.forward_fill(TOP_OF_BOOK, window), **span_inputs}
    )
    return _spans(timeline, bin_us)


def _spans_by_slice(timeline: DataFrame, keys: Sequence[str], bin_us: int) -> DataFrame:
    """Compute the same spans as `_session_spans` without a session-wide window.

    Also add `bins_before`, the number of preceding bins in the session.
    """
    series = Series(keys, ["bin", "is_trade"], BINS_PER_TASK * bin_us)
    timeline = materialize(
        timeline.withColumn("is_trade", F.isnotnull("trade_count")), "bins"
    )
    timeline = lookup(
        timeline,
        timeline.groupBy(*keys).agg(F.max("own_bin").alias("book_end")),
        keys,
        ["bin"],
    ).where(IS_EFFECTIVE_BIN)
    forward_fills = {name: latest(name) for name in TOP_OF_BOOK}
    timeline = series.scan(
        timeline,
        **forward_fills,
        next_bin=upcoming("bin", own_row=False),
        traded=running_max("is_trade"),
    )
    spans = _spans(timeline, bin_us).where("until >= bin")
    spans = materialize(
        spans.withColumn("bins", F.expr(f"(until - bin) div {bin_us} + 1")), "spans"
    )
    return series.scan(spans, bins_before=running_sum("bins", own_row=False)).fillna(
        0, ["bins_before"]
    )


def _split_into_blocks(
    spans: DataFrame, keys: Sequence[str], bin_us: int, num_tasks: int
) -> DataFrame:
    """Split spans into fixed-size blocks. Bins before `own_from` are only lookback for the block's first returns."""
    padded_end_index = f"bins_before + bins - 1 + {VOLATILITY_WINDOW}"
    blocks = spans.selectExpr(
        "*",
        f"explode(sequence(bins_before div {BINS_PER_TASK}, ({padded_end_index}) div {BINS_PER_TASK})) AS block",
    ).withColumn(
        "own_from", F.expr(f"bin + (block * {BINS_PER_TASK} - bins_before) * {bin_us}")
    )
    first_bin = F.expr(f"greatest(bin, own_from - {VOLATILITY_WINDOW * bin_us})")
    clipped_columns = {
        name: F.when(first_bin == F.col("bin"), F.col(name))
        for name in bars.TRADE_SUM_COLUMNS
    }
    clipped_columns |= {
        "bin": first_bin,
        "until": F.expr(f"least(until, own_from + {(BINS_PER_TASK - 1) * bin_us})"),
    }
    return fan_out(
        blocks.withColumns(clipped_columns), *keys, "block", at_least=num_tasks
    )


def _bin_features(spans: DataFrame, keys: Sequence[str], bin_us: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("ts")
    return (
        bars.fill_empty_bins(spans, bin_us)
        .selectExpr(
            "*",
            "(best_bid + best_ask) / 2 AS midprice",
            "best_ask - best_bid AS spread",
        )
        .withColumn("ret", simple_return("midprice", window))
        .withColumn(
            "volatility",
            TRADE_BOOK_ANNUALISATION_FACTOR
            * F.stddev_samp("ret").over(rolling_window(window, VOLATILITY_WINDOW)),
        )
        .withColumns(
            {
                "trades": F.expr("int(amount > 0)"),
                "imbalance": imbalance(TRADE_BOOK_DEPTH_EPSILON),
            }
        )
    )


def _book_bins(books: DataFrame, bin_us: int, keys: Sequence[str]) -> DataFrame:
    """Return the top of book from the single latest snapshot before each bin start, with its source bin as `own_bin`."""
    latest_snapshot = (
        f"max(struct(ts_us, snapshot_id, {', '.join(TOP_OF_BOOK)})) AS top"
    )
    return (
        with_top_of_book(with_session_date(books))
        .groupBy(*keys, next_bin_start(F.col("ts_us"), bin_us).alias("bin"))
        .agg(F.expr(latest_snapshot))
        .select(
            *keys,
            "bin",
            "top.*",
            bin_start(F.col("top.ts_us"), bin_us).alias("own_bin"),
        )
    )


def quote_replay(
    ticks: DataFrame, step_us: int = SECOND, tick_size: float = 0.01
) -> DataFrame:
    """Return the rows of `quote_steps` with a per-symbol `step` index. Long ranges of a symbol stay co-located."""
    steps, series = _build_complete_steps(ticks, step_us)
    return _round_prices_to_tick(series.number(steps, "step"), tick_size).selectExpr(
        "symbol", "ts", "step", *QUOTE_FEATURES
    )


def quote_steps(
    ticks: DataFrame, step_us: int = SECOND, tick_size: float = 0.01
) -> DataFrame:
    """Resample ticks to one row per symbol and step, with prices rounded to the tick size.

    Features are computed per tick. Each step takes the last non-null value of each feature independently, so its
    values may come from different ticks. Steps with no ticks or with missing features are dropped. Ticks are
    shuffled once, and steps at most once.
    """
    return _round_prices_to_tick(
        _build_complete_steps(ticks, step_us)[0], tick_size
    ).selectExpr("symbol", "ts", *QUOTE_FEATURES)


def _build_complete_steps(ticks: DataFrame, step_us: int) -> tuple[DataFrame, Series]:
    """Return the steps with no missing features and the `Series` that describes their partitioning.

    Each slice of ticks is aggregated locally; partial aggregates of steps that span slices are merged afterwards.
    """

    def build_aggregates(order_column: str) -> list[Column]:
        last_value_columns = [
            "midprice",
            *TOP_OF_BOOK,
            "volatility",
            "ret",
            "vol_rolling",
            "imbalance",
        ]
        totals = [F.sum(name).alias(name) for name in ("num_trades", "traded_vol")]
        return [
            *[
                last_non_null(name, order_column).alias(name)
                for name in last_value_columns
            ],
            *totals,
        ]

    step_start = F.timestamp_micros(bin_start(F.unix_micros("ts"), step_us)).alias("ts")
    value_columns = nan_to_null(
        "midprice", "spread", "bid_size", "ask_size", "volume", "volatility"
    )
    projected = ticks.select(
        "tick_id",
        "symbol",
        "ts",
        *value_columns,
        array_size_or_zero("trades").alias("num_trades"),
    )
    tick_series = TICKS.fitted(ticks)
    if tick_series.is_whole:
        features = _tick_features(
            projected.repartition("symbol").distinct(), _tick_window("symbol")
        )
        return features.groupBy("symbol", step_start).agg(
            *build_aggregates(POSITION)
        ).dropna(), replace(tick_series, order=["ts"])

    deduplicated = tick_series.partitioned(projected).distinct()
    slice_window = _tick_window(SLICE, "symbol")
    features = _tick_features(
        deduplicated.unionByName(
            _lookback_rows(deduplicated, slice_window), allowMissingColumns=True
        ),
        slice_window,
    )
    partial_steps = features.groupBy(
        F.col(SLICE).alias("part"), "symbol", step_start
    ).agg(*build_aggregates(POSITION))
    step_series = Series(["symbol"], ["ts"], STEPS_PER_SLICE * step_us)
    return (
        step_series.partitioned(partial_steps)
        .groupBy(SLICE, "symbol", "ts")
        .agg(*build_aggregates("part"))
        .dropna(),
        step_series,
    )


def _tick_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*TICKS.order)


def _round_prices_to_tick(steps: DataFrame, tick_size: float) -> DataFrame:
    rounded = {
        name: round_to_tick(name, tick_size)
        for name in ("midprice", "best_bid", "best_ask")
    }
    return (
        steps.selectExpr(
            "*", "midprice AS vwap_step", "bid_size + ask_size AS depth_at_best"
        )
        .withColumns(rounded)
        .selectExpr("*", "best_ask - best_bid AS spread")
    )


def _lookback_rows(ticks: DataFrame, slice_window: WindowSpec) -> DataFrame:
    """Return the forward-filled midprices just before each slice, as rows with no timestamp so they sort first."""
    filled_mid = (
        F.last("midprice", ignorenulls=True)
        .over(expanding_window(slice_window))
        .alias("mid")
    )
    lead_tick_id = (
        F.lead("tick_id", VOLATILITY_WINDOW).over(slice_window).alias("beyond")
    )
    slice_tails = (
        ticks.select(SLICE, "symbol", "ts", "tick_id", filled_mid, lead_tick_id)
        .where("beyond IS NULL")
        .groupBy(SLICE, "symbol")
        .agg(F.expr("sort_array(collect_list(struct(ts, tick_id, mid))).mid AS mids"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy(SLICE)
    opening_mid = F.last(F.element_at("mids", -1), ignorenulls=True).over(
        before(symbol_window)
    )
    filled_tail = F.expr("transform(mids, mid -> coalesce(mid, opening))")
    # Every slice has at least one tick, so looking back N slices is enough to cover N ticks.
    preceding_mids = F.flatten(
        F.collect_list(filled_tail).over(
            symbol_window.rowsBetween(-VOLATILITY_WINDOW, -1)
        )
    )
    latest_mids = f"slice(earlier, greatest(size(earlier) - {VOLATILITY_WINDOW - 1}, 1), {VOLATILITY_WINDOW}) AS mids"
    lookback = (
        slice_tails.withColumn("opening", opening_mid)
        .withColumn("earlier", preceding_mids)
        .selectExpr(SLICE, "symbol", latest_mids)
    )
    return TICKS.beside(lookback).selectExpr(
        SLICE, "symbol", "posexplode_outer(mids) AS (tick_id, midprice)"
    )


def _tick_features(ticks: DataFrame, window: WindowSpec) -> DataFrame:
    last_mid = F.last("midprice", ignorenulls=True)
    ret = (
        F.try_divide(
            last_mid.over(expanding_window(window)), last_mid.over(before(window))
        )
        - 1
    )
    return (
        ticks.withColumns({"ret": ret, POSITION: F.row_number().over(window)})
        .withColumn(
            "vol_rolling",
            QUOTE_ANNUALISATION_FACTOR
            * F.stddev_samp("ret").over(rolling_window(window, VOLATILITY_WINDOW)),
        )
        .where("ts IS NOT NULL")
        .selectExpr(
            "*",
            "midprice - spread / 2 AS best_bid",
            "midprice + spread / 2 AS best_ask",
            "coalesce(num_trades * volume / (num_trades + 1e-6), 0) AS traded_vol",
        )
        .withColumn("imbalance", imbalance(QUOTE_DEPTH_EPSILON))
    )


def profile_aggregates(
    time: str = "ts", volatility: str = "volatility"
) -> list[Column]:
    """Return aggregate expressions that profile the time range, prices, spreads and volatility of replay rows."""
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"min({time}) AS first_ts"),
        F.expr(f"max({time}) AS last_ts"),
        F.expr("min(midprice) AS min_price"),
        F.expr("max(midprice) AS max_price"),
        F.expr("avg(spread) AS mean_spread"),
        F.avg(basis_points(F.col("spread"), F.col("midprice"))).alias(
            "mean_spread_bps"
        ),
        F.expr(f"avg({volatility}) AS mean_volatility"),
    ]
