"""Tests for price outlier and feed gap detection against pure-Python references. Price spikes are synthetic."""

import itertools
import math
import random
import statistics

import pytest

from quotelab.operators import gaps, outliers, series
from quotelab.operators.outliers import OutlierRule
from quotelab.plans.market import health, replay
from quotelab.session import configured
from quotelab.sources.tables import table_path, table_paths
from tests.comparison import assert_same_rows
from tests.odd_tables import MIDNIGHT_US, at, write_tables


def make_trade(
    trade_id: int, offset_us: int, price: float | None, symbol: str = "A"
) -> dict:
    return dict(
        trade_id=trade_id,
        exchange="x",
        symbol=symbol,
        ts_us=MIDNIGHT_US + offset_us,
        price=price,
        amount=1.0,
    )


def reference_trade_checks(trades: list[dict], rule: OutlierRule):
    sorted_trades = sorted(
        trades, key=lambda row: (row["symbol"], row["ts_us"], row["trade_id"])
    )
    for _, session in itertools.groupby(
        sorted_trades, lambda row: (row["symbol"], at(row["ts_us"]).date())
    ):
        prices = {row["trade_id"]: row["price"] or 0 for row in session}
        for index, (trade_id, price) in enumerate(prices.items()):
            window = list(prices.values())[
                max(index - rule.neighbours, 0) : index + rule.neighbours + 1
            ]
            valid_prices = [value for value in window if value > 0]
            median = statistics.median(valid_prices) if valid_prices else None
            mad = (
                statistics.median(abs(value - median) for value in valid_prices)
                if valid_prices
                else None
            )
            is_outlier = price > 0 and abs(price - median) > max(
                rule.mads * mad, rule.share * median
            )
            status = "outlier" if is_outlier else "ok" if price > 0 else "bad_price"
            yield trade_id, median, mad, status, price if status == "ok" else median


@pytest.mark.parametrize(
    ("neighbours", "slice_rows", "batch_rows"),
    [(25, 40, 7), (2, 10**6, 1000), (0, 10**6, 1)],
)
def test_outlier_detection_matches_brute_force_reference(
    spark, table, monkeypatch, neighbours, slice_rows, batch_rows
):
    rng = random.Random(0)
    rule = OutlierRule(neighbours)
    trades = [
        make_trade(trade_id, rng.randint(-50, 400), round(rng.gauss(100, 0.3), 2))
        for trade_id in range(900)
    ]
    for trade_id in range(0, 900, 100):
        trades[trade_id]["price"] *= rng.choice((100, 0.01, 1.2))
        trades[trade_id + 1]["price"] = rng.choice((None, math.nan, 0.0, -5.0))
    trades += [make_trade(1000, 0, None, "B"), make_trade(1001, 0, 5.0, "C")]
    monkeypatch.setattr(series, "BLOCK_ROWS", 16)
    with (
        configured(spark, series.SLICE_ROWS_CONF, slice_rows),
        configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows),
    ):
        repaired_df = outliers.repair_prices(
            table("trade_prints", trades + trades[::5]), rule
        )
        actual = repaired_df.select(
            "trade_id", "median_price", "mad", "status", "clean_price"
        ).collect()
    assert_same_rows(actual, reference_trade_checks(trades, rule))
    if neighbours == 25:
        assert sorted(
            row.trade_id for row in actual if row.status == "outlier"
        ) == list(range(0, 900, 100))


def test_repair_trades_reports_repairs_and_writes_replayable_feed(spark, tmp_path):
    trades = [
        make_trade(index, index, price)
        for index, price in enumerate((10.0, 10.0, 1000.0, 0.0, 10.0))
    ]
    books = [
        dict(
            snapshot_id=1,
            exchange="x",
            symbol="A",
            ts_us=MIDNIGHT_US,
            bids="[[9,1]]",
            asks="[[11,1]]",
        )
    ]
    input_dir = write_tables(
        tmp_path / "in",
        trade_prints=[*trades, make_trade(9, 0, None, "B")],
        book_snapshots=books,
    )
    health.repair_trades(
        spark, table_path(input_dir, "trade_prints"), output := str(tmp_path / "out")
    )
    cleaned_path, repairs_path, sessions_path = table_paths(
        output, "trade_prints", "repairs", "sessions"
    )
    expected_repairs = [
        (2, 1000.0, "outlier"),
        (3, 0.0, "bad_price"),
        (9, None, "bad_price"),
    ]
    assert_same_rows(
        spark.read.parquet(repairs_path).select("trade_id", "price", "status"),
        expected_repairs,
    )
    counts_df = spark.read.parquet(sessions_path).select(
        "symbol", "repaired", "unrepairable"
    )
    assert_same_rows(counts_df, [("A", 2, 0), ("B", 0, 1)])
    replay_df = replay.build_trade_book_replay(
        spark, cleaned_path, table_path(input_dir, "book_snapshots"), f"{output}/replay"
    )
    assert_same_rows(replay_df.select("notional"), [(50.0,)])


def test_orders_join_to_every_enclosing_gap_with_exclusive_bounds(spark, tmp_path):
    second_us = 10**6
    three_days_us = 3 * 86_400 * 10**6
    ticks = [
        dict(symbol="A", ts=at(MIDNIGHT_US + offset_us))
        for offset_us in (0, 0, 10 * second_us, 20 * second_us + 1)
    ]
    orders = [
        dict(
            order_id=order_id,
            run_id=order_id % 2,
            symbol="A",
            ts=at(MIDNIGHT_US + offset_us),
            side="bid",
            qty=2,
            filled=True,
        )
        for order_id, offset_us in enumerate(
            (
                -1,
                10 * second_us,
                10 * second_us + 1,
                20 * second_us + 1,
                three_days_us - 1,
                three_days_us,
            )
        )
    ]
    trades = [
        make_trade(1, 0, None),
        make_trade(2, three_days_us, None),
        make_trade(3, 0, None, "B"),
        make_trade(4, 11 * second_us, None, "B"),
    ]
    input_dir = write_tables(
        tmp_path / "in", quote_ticks=ticks, trade_prints=trades, order_events=orders * 2
    )
    inputs = table_paths(
        input_dir, "quote_ticks", "trade_prints", "book_snapshots", "order_events"
    )
    exposure_df = health.measure_gap_exposure(spark, *inputs, str(tmp_path)).drop(
        "exchange", "gap_start", "gap_end"
    )
    expected = [
        ("quotes", "A", 10 * second_us + 1, 1, 1, 1, 2.0, 0.0),
        ("trades", "A", three_days_us, 4, 2, 4, 8.0, 0.0),
    ]
    assert_same_rows(
        exposure_df, [*expected, ("trades", "B", 11 * second_us, 0, 0, 0, 0.0, 0.0)]
    )
    exposed_orders_df = spark.read.parquet(
        table_path(str(tmp_path), "exposed_orders")
    ).select("feed", "order_id")
    assert_same_rows(
        exposed_orders_df,
        [("quotes", 2), *[("trades", order_id) for order_id in (1, 2, 3, 4)]],
    )


def test_empty_feeds_have_no_outliers_and_no_gaps(table):
    ticks_df, trades_df, books_df = (
        table(name, []) for name in ("quote_ticks", "trade_prints", "book_snapshots")
    )
    assert outliers.repair_prices(trades_df).isEmpty()
    gaps_df = gaps.find_feed_gaps(
        gaps.collect_feed_timestamps(ticks_df, trades_df, books_df)
    )
    assert gaps.summarise_gap_exposure(
        gaps_df, gaps.orders_in_gaps(table("order_events", []), gaps_df)
    ).isEmpty()
