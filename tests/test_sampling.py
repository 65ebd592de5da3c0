"""Tests for sampling and approximate queries: deterministic outputs, distributions and reproducibility."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab.operators import candles, quality
from quotelab.plans.index import QUERIES
from quotelab.plans.statements import load_statement
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples
from tests.odd_tables import write_tables


def assert_mean(values, mean: float, stddev: float) -> None:
    """Assert that the sample mean is within five standard errors of `mean`."""
    assert abs(np.mean(values) - mean) <= 5 * stddev / math.sqrt(len(values))


def assert_uniform(values, low: float, high: float) -> None:
    assert low <= min(values) and max(values) <= high
    assert_mean(values, (low + high) / 2, (high - low) / math.sqrt(12))


def assert_standard_normal(values) -> None:
    assert_mean(values, 0, 1)
    assert_mean(np.square(values), 1, math.sqrt(2))


@pytest.fixture(scope="module")
def reordered_dir(odd_rows, odd_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("reordered"),
        **{name: rows[::-1] for name, rows in odd_rows.items()},
    )


@pytest.mark.parametrize(
    "name",
    [
        "kline_tick_expansion",
        "sampled_episode_windows",
        "partial_fill_sizes",
        "rollout_minibatch_sample",
    ],
)
def test_sampling_is_independent_of_input_order(spark, odd_dir, reordered_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), QUERIES[name](spark, reordered_dir))


def test_candle_to_tick_expansion(spark, data_dir):
    features = (
        connect_duckdb(data_dir)
        .sql(load_statement("kline_feature_etl"))
        .to_arrow_table()
        .to_pylist()
    )
    bars = {
        (bar["symbol"], bar["open_ts"]): bar | {"n": max(1, int(bar["volume"] // 100))}
        for bar in features
    }
    ticks = QUERIES["kline_tick_expansion"](spark, data_dir).toArrow().to_pylist()
    assert Counter((tick["symbol"], tick["open_ts"]) for tick in ticks) == {
        key: bar["n"] for key, bar in bars.items()
    }

    noise, price_offsets = [], []
    for tick in ticks:
        bar = bars[tick["symbol"], tick["open_ts"]]
        assert tick["ts"] == bar["open_ts"] + timedelta(
            microseconds=tick["tick_no"] * 60_000_000 // bar["n"]
        )
        assert [tick[name] for name in ("spread", "volume")] == [
            bar["spread"],
            bar["volume"],
        ]
        if bar["spread"]:
            noise.append(
                (tick["midprice"] - bar["midprice"]) / (0.1 * abs(bar["spread"]))
            )
            price_offsets += [
                (trade["price"] - tick["midprice"]) / abs(bar["spread"])
                for trade in tick["trades"]
            ]
    assert_standard_normal(noise)
    assert_uniform(price_offsets, -0.5, 0.5)
    assert_uniform(
        [tick[side] for tick in ticks for side in ("bid_size", "ask_size")], 10, 100
    )
    trade_sizes = [trade["size"] for tick in ticks for trade in tick["trades"]]
    assert_uniform(trade_sizes, 1, 10)
    expected_trade_count = sum(bar["trade_count"] for bar in features)
    assert_mean(
        [len(trade_sizes)], expected_trade_count, math.sqrt(expected_trade_count)
    )


def test_sampled_windows(spark, data_dir):
    valid_ticks = defaultdict(list)
    sql = f"SELECT symbol, tick_id, midprice, spread FROM ({load_statement('distinct_ticks')})"
    for symbol, *tick in (
        connect_duckdb(data_dir)
        .sql(f"{sql} WHERE midprice > 0 AND spread > 0 ORDER BY ts, tick_id")
        .fetchall()
    ):
        valid_ticks[symbol].append(tick)
    rows = to_tuples(QUERIES["sampled_episode_windows"](spark, data_dir))
    windows = {
        (symbol, episode): (start, *mults)
        for symbol, episode, _, start, _, *mults, _, _ in rows
    }
    assert set(windows) == {
        (symbol, i)
        for symbol, ticks in valid_ticks.items()
        if len(ticks) > 100
        for i in range(10)
    }

    expected = []
    for (symbol, episode), (start, mid_mult, spread_mult) in windows.items():
        count = len(valid_ticks[symbol])
        assert 100 <= start <= count - 1001 if count > 1100 else start == 0
        expected += [
            (
                symbol,
                episode,
                t,
                start,
                tick_id,
                mid_mult,
                spread_mult,
                mid * mid_mult,
                spread * spread_mult,
            )
            for t, (tick_id, mid, spread) in enumerate(
                valid_ticks[symbol][start : start + min(1000, count - 100)]
            )
        ]
    assert_same_rows(rows, expected)
    starts, mid_mults, spread_mults = zip(*windows.values())
    assert len(set(starts)) > 5
    assert_uniform(mid_mults, 0.8, 1.2)
    assert_uniform(spread_mults, 0.5, 1.5)


def test_partial_fills(spark, data_dir):
    sql = "SELECT DISTINCT order_id, qty, distance FROM order_events WHERE qty > 0 AND distance >= 0 ORDER BY 1"
    ids, qty, distance = np.array(connect_duckdb(data_dir).sql(sql).fetchall()).T
    fills_pdf = (
        QUERIES["partial_fill_sizes"](spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("order_id")
    )
    linear_prob = np.maximum(0, 1 - distance / 10)
    models = {
        "exponential": (np.exp(-2 * distance), 0.85),
        "linear": (linear_prob, np.maximum(0.1, linear_prob)),
    }
    fill_ratios = {}
    for model, (prob, mean_ratio) in models.items():
        model_pdf = fills_pdf[fills_pdf.model == model]
        assert np.allclose(
            model_pdf[["order_id", "fill_prob", "expected_qty"]].T,
            [ids, prob, prob * mean_ratio * qty],
        )
        fill_ratios[model] = model_pdf.filled_qty.to_numpy() / qty
        assert_mean(
            [np.count_nonzero(fill_ratios[model])],
            prob.sum(),
            math.sqrt((prob * (1 - prob)).sum()),
        )
    assert np.allclose(
        fill_ratios["linear"],
        np.maximum(0.1, linear_prob) * (fill_ratios["linear"] > 0),
    )
    nonzero_ratios = fill_ratios["exponential"][fill_ratios["exponential"] > 0]
    assert_mean(nonzero_ratios == 1, 0.7, math.sqrt(0.7 * 0.3))
    assert_uniform(nonzero_ratios[nonzero_ratios < 1], 0.2, 0.8)


def test_minibatches(spark, data_dir):
    buffers = defaultdict(dict)
    sql = "SELECT run_id, rollout, t, actions, reward FROM rollout_steps ORDER BY t"
    for run_id, rollout, t, *step in connect_duckdb(data_dir).sql(sql).fetchall():
        buffers[run_id, rollout][t] = (len(buffers[run_id, rollout]), step)
    batches = defaultdict(dict)
    relative_positions = []
    for run_id, rollout, epoch, batch, slot, t, *step in to_tuples(
        QUERIES["rollout_minibatch_sample"](spark, data_dir)
    ):
        position, expected_step = buffers[run_id, rollout][t]
        assert step == expected_step
        batches[run_id, rollout, epoch, batch][slot] = t
        relative_positions.append((position + 0.5) / len(buffers[run_id, rollout]))
    assert set(batches) == {
        (*key, e, b)
        for key in buffers
        for e in range(4)
        for b in range(len(buffers[key]) // 64)
    }
    assert all(
        sorted(slots) == list(range(64)) and len(set(slots.values())) == 64
        for slots in batches.values()
    )
    assert len({tuple(slots.values()) for slots in batches.values()}) == len(batches)
    assert_uniform(relative_positions, 0, 1)


def test_high_volume_candle_is_expanded_across_partitions(spark):
    def expand_candle(volume: float):
        columns = f"'A' symbol, now() open_ts, {volume}D volume, 9 trade_count, 1D midprice, 1D spread, 1D volatility"
        return candles.expand_to_ticks(spark.sql(f"SELECT {columns}"))

    by_partition = (
        expand_candle(1e8)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("tick_no"))
        .collect()
    )
    assert len(by_partition) > 2 and np.sum(by_partition, axis=0)[1:].tolist() == [
        10**6,
        10**6 * (10**6 - 1) // 2,
    ]
    assert len(expand_candle(3e11).take(2)) == 2


SPREADS_SQL = f"""
    SELECT symbol, 10000 * spread / midprice FROM ({load_statement("distinct_ticks")})
    WHERE midprice > 0 AND spread IS NOT NULL
"""
PNL_CHANGES_SQL = f"""
    SELECT agent, cum_pnl - lag(cum_pnl, 1, 0) OVER (PARTITION BY run_id, episode ORDER BY t)
    FROM ({load_statement("agent_steps")})
"""


def test_session_activity_is_exact_for_small_sessions(spark, data_dir):
    sql = f"""
        SELECT
            exchange, symbol, session_date, max(ts_us) // 100000 - min(ts_us) // 100000 + 1,
            count(DISTINCT ts_us // 100000), count(DISTINCT ts_us // 1000000), count(DISTINCT price) FILTER (price > 0)
        FROM ({load_statement("distinct_trades")}) GROUP BY ALL
    """
    assert_same_rows(
        QUERIES["approx_session_activity"](spark, data_dir),
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )


def test_large_session_activity_is_within_tolerance_and_ignores_order_and_duplicates(
    spark,
):
    trades_df = spark.range(200_000).selectExpr(
        "'x' exchange", "'A' symbol", "id * 400000 ts_us", "1 + id / 100 price"
    )
    estimate = quality.session_activity(trades_df).first()
    assert estimate[-3:] == pytest.approx((200_000, 80_000, 200_000), rel=0.05)
    assert (
        quality.session_activity(trades_df.union(trades_df).repartition(3)).first()
        == estimate
    )
