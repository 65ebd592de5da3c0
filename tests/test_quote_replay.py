"""Tests that quote replay matches a sequential per-symbol reference, regardless of slice boundaries."""

import itertools
import random
import statistics

import pytest

from quotelab.functions.clock import SECOND
from quotelab.operators.replay import quote_replay
from quotelab.operators.series import SLICE_ROWS_CONF
from quotelab.session import configured
from tests.comparison import assert_same_rows
from tests.odd_tables import MIDNIGHT_US, at


def make_synthetic_ticks() -> list[dict]:
    """Generate dense and sparse ticks, with runs of null and zero prices longer than a slice and the lookback."""
    rng, ticks = random.Random(3), []
    for symbol, gaps in {
        "DENSE": [0, 0, 100_000],
        "SPARSE": [11 * SECOND],
        "MIXED": [0, 0, 1, 25 * SECOND],
    }.items():
        prices = [None] * 3
        for invalid_prices in (
            [None] * 45,
            [0.0] * 30,
            [None],
            [0.0],
            [None] * 400,
            [],
        ):
            prices += [*(rng.uniform(9, 11) for _ in range(25)), *invalid_prices]
        for price, offset in zip(
            prices, itertools.accumulate(rng.choices(gaps, k=len(prices)))
        ):
            quote = dict(
                midprice=price, spread=0.5, bid_size=1.0, ask_size=2.0, volatility=0.1
            )
            ticks.append(
                dict(
                    tick_id=len(ticks),
                    symbol=symbol,
                    offset=offset,
                    ts=at(MIDNIGHT_US + offset),
                    **quote,
                )
            )
    return ticks


def reference_quote_replay(ticks: list[dict], step_us: int):
    for symbol, symbol_ticks in itertools.groupby(ticks, lambda tick: tick["symbol"]):
        steps, returns, last_price = {}, [], None
        for tick in symbol_ticks:
            prev_price = last_price
            last_price = last_price if tick["midprice"] is None else tick["midprice"]
            returns.append(last_price / prev_price - 1 if prev_price else None)
            window = [value for value in returns[-20:] if value is not None]
            values = (
                tick["midprice"],
                returns[-1],
                252**0.5 * statistics.stdev(window) if len(window) > 1 else None,
            )
            start = tick["offset"] // step_us * step_us
            steps[start] = [
                old if new is None else new
                for old, new in zip(steps.get(start, values), values)
            ]
        valid_starts = (start for start, values in steps.items() if None not in values)
        yield from (
            (symbol, at(MIDNIGHT_US + start), step, *steps[start])
            for step, start in enumerate(valid_starts)
        )


@pytest.mark.parametrize(
    ("step_us", "setting", "value"),
    [
        (SECOND, "spark.sql.shuffle.partitions", 37),
        (7 * SECOND, "spark.sql.adaptive.enabled", "false"),
        (600 * SECOND, "spark.sql.unionOutputPartitioning", "false"),
        (SECOND, SLICE_ROWS_CONF, 10**6),
    ],
)
def test_returns_and_volatility_match_reference_across_slices(
    spark, table, step_us, setting, value
):
    ticks = make_synthetic_ticks()
    with configured(spark, SLICE_ROWS_CONF, 1), configured(spark, setting, value):
        replay_df = quote_replay(table("quote_ticks", ticks + ticks[::7]), step_us)
        actual_df = replay_df.select(
            "symbol", "ts", "step", "vwap_step", "ret", "vol_rolling"
        )
        assert_same_rows(actual_df, reference_quote_replay(ticks, step_us))


def test_empty_input_produces_no_steps(table):
    assert quote_replay(table("quote_ticks", [])).isEmpty()
