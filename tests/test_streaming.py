"""Test exactly-once output when a stream restarts after crashing between a batch write and its checkpoint."""

import dataclasses
import functools
import itertools
import operator
import os
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotelab.plans.statements import load_statement
from quotelab.settings import REPLAY
from quotelab.sources.folders import Folder
from quotelab.sources.store import Store
from quotelab.sources.tables import table_path
from quotelab.streaming import bars, episodes, ordering, orders, paper, stalls, ticks
from quotelab.streaming.runner import TriggerSettings, await_queries
from tests import step_by_step as plain
from tests.comparison import (
    assert_same_rows,
    load_checkpoints,
    connect_duckdb,
    to_tuples,
)
from tests.odd_tables import MIDNIGHT_US, to_arrow_table, at

NUM_FILES = 3
THREE_HOURS = 3 * 3600
ON_TIME_PREDICATE = "received_at <= ts + INTERVAL 60 SECONDS"


def in_arrival_order(rows: list[dict], files: int = NUM_FILES) -> list[list[dict]]:
    """Sort rows by arrival time and split them evenly into files. Duplicates may span file boundaries."""
    ordered = sorted(
        rows,
        key=lambda row: (
            row.get("received_us") or row["received_at"],
            row.get("order_id", 0),
        ),
    )
    return [
        ordered[len(rows) * i // files : len(rows) * (i + 1) // files]
        for i in range(files)
    ]


@pytest.fixture(params=["in order", "overtaken"])
def as_files(request, monkeypatch):
    """Split rows into files in arrival order, or deliver the second-to-last file last, after a state snapshot."""
    monkeypatch.setattr(ordering, "SNAPSHOT_EVERY", 1)
    if request.param == "in order":
        return in_arrival_order
    return lambda rows: list(operator.itemgetter(0, 1, 3, 2)(in_arrival_order(rows, 4)))


def fetch_rows(data_dir: str, sql: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def get_first_quote(books: list[dict], side: str) -> tuple:
    """Return the price and size from the first book snapshot with a non-null price on the given side."""
    levels = ((book[f"best_{side}"], book[f"{side}_size"]) for book in books)
    return next((level for level in levels if level[0] is not None), (None, None))


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Run a job on each source's first file, crash after the batch commits, then restart with the remaining files."""

    def write_source_file(name: str, file_index: int, rows: list[dict]) -> None:
        path = tmp_path / name / f"{file_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(to_arrow_table(name, rows), path)
        os.utime(path, (file_index, file_index))

    def run(
        job,
        trigger: TriggerSettings = TriggerSettings(files_per_batch=1),
        **sources: list[list[dict]],
    ) -> str:
        def process_available_files() -> None:
            await_queries(
                job(
                    spark,
                    *[str(tmp_path / name) for name in sources],
                    str(tmp_path / "out"),
                    trigger,
                )
            )

        def publish_and_crash(folder, name: str, text: str) -> None:
            original_publish(folder, name, text)
            if name.endswith(".json"):
                raise ConnectionError("lost after writing")

        original_publish = Folder.publish
        for name, files in sources.items():
            write_source_file(name, 0, files[0])
        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="lost after writing"),
        ):
            patch.setattr(Folder, "publish", publish_and_crash)
            process_available_files()
        for name, files in sources.items():
            for file_index, rows in enumerate(files[1:], 1):
                write_source_file(name, file_index, rows)
        process_available_files()
        return str(tmp_path / "out")

    return run


def test_ticks_are_ingested_exactly_once_in_any_order(
    spark, odd_dir, odd_rows, run_with_a_crash
):
    output = run_with_a_crash(
        ticks.stream_ticks,
        quote_ticks=[odd_rows["quote_ticks"][i::2] for i in range(2)],
    )
    status_expr = "if(midprice > 0, if(spread >= 0, 'ok', 'bad_spread'), 'bad_price')"
    sql = f"SELECT tick_id, midprice - spread / 2, {status_expr} FROM ({load_statement('distinct_ticks')})"
    expected = connect_duckdb(odd_dir).sql(sql).fetchall()
    columns = ["tick_id", "best_bid", "status"]
    assert_same_rows(ticks.read_ingested_ticks(spark, output).select(columns), expected)
    assert_same_rows(
        Store(spark, output).read("ticks").select(columns),
        [row for row in expected if row[2] == "ok"],
    )


def test_volatility_follows_event_time_order(
    spark, odd_dir, odd_rows, run_with_a_crash, as_files
):
    output = run_with_a_crash(
        ticks.stream_volatility, quote_ticks=as_files(odd_rows["quote_ticks"])
    )
    sql = f"SELECT tick_id, symbol, ts, midprice FROM ({load_statement('distinct_ticks')}) WHERE {ON_TIME_PREDICATE} AND midprice > 0"
    expected, prices = [], {}
    for tick_id, symbol, ts, midprice in to_tuples(
        connect_duckdb(odd_dir).sql(f"{sql} ORDER BY ts, tick_id").to_arrow_table()
    ):
        window = prices[symbol] = [*prices.get(symbol, [])[-19:], midprice]
        volatility = (
            252**0.5 * np.diff(np.log(window)).std() if len(window) > 1 else 0.01
        )
        expected.append((tick_id, symbol, ts, len(window), volatility))
    assert_same_rows(ticks.read_volatility(spark, output), expected)


def test_quote_bars_quarantine_late_ticks(spark, odd_dir, odd_rows, run_with_a_crash):
    output = run_with_a_crash(
        bars.stream_quote_bars, quote_ticks=in_arrival_order(odd_rows["quote_ticks"])
    )
    distinct_sql = f"({load_statement('distinct_ticks')})"
    latest_quote_exprs = ", ".join(
        f"arg_max({name}, (ts, tick_id))" for name in bars.QUOTE_COLUMNS
    )
    sql = f"""
        SELECT symbol, date_trunc('second', ts), count(*), {latest_quote_exprs}, coalesce(sum(volume), 0), sum(num_trades)
        FROM {distinct_sql} WHERE {ON_TIME_PREDICATE} GROUP BY ALL
    """
    assert_same_rows(
        bars.read_quote_bars(spark, output), connect_duckdb(odd_dir).sql(sql).fetchall()
    )
    late_ids = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT tick_id FROM {distinct_sql} WHERE NOT {ON_TIME_PREDICATE}")
        .fetchall()
    )
    assert_same_rows(Store(spark, output).read("late").select("tick_id"), late_ids)


def test_late_trades_update_existing_bars(spark, odd_dir, odd_rows, run_with_a_crash):
    trigger = TriggerSettings(files_per_batch=1, partitions=2, merge_every=2)
    output = run_with_a_crash(
        bars.stream_trade_bars,
        trigger,
        trade_prints=in_arrival_order(odd_rows["trade_prints"]),
    )
    metrics = ["trade_count", "last_price", "amount", "notional"]
    sql = f"SELECT exchange, symbol, start_us, {', '.join(metrics)} FROM ({load_statement('second_trade_bars')})"
    bars_df = bars.read_trade_bars(spark, output).select(
        "exchange", "symbol", F.unix_micros("ts"), *metrics
    )
    assert_same_rows(bars_df, connect_duckdb(odd_dir).sql(sql).fetchall())


def test_replay_bars_join_two_streams(
    spark, odd_dir, odd_rows, run_with_a_crash, as_files
):
    tables = ("trade_prints", "book_snapshots")
    output = run_with_a_crash(
        bars.stream_replay_bars, **{name: as_files(odd_rows[name]) for name in tables}
    )
    feeds = [
        fetch_rows(odd_dir, load_statement(name))
        for name in ("distinct_trades", "book_tops")
    ]
    trades, books = (
        [row for row in feed if row["received_us"] - row["ts_us"] <= 60_000_000]
        for feed in feeds
    )
    books.sort(key=lambda book: (book["ts_us"], book["snapshot_id"]), reverse=True)
    session_key = operator.itemgetter("exchange", "symbol", "session_date")
    bins, expected = defaultdict(list), []
    for trade in trades:
        bins[session_key(trade), trade["ts_us"] // 100_000 * 100_000].append(
            (trade["amount"] or 0.0, trade["price"] or 0)
        )
    for (key, start_us), bar_trades in bins.items():
        prior_books = [
            book
            for book in books
            if session_key(book) == key and book["ts_us"] <= start_us
        ]
        (bid, bid_size), (ask, ask_size) = (
            get_first_quote(prior_books, side) for side in ("bid", "ask")
        )
        totals = sum(amount for amount, _ in bar_trades), sum(
            amount * price for amount, price in bar_trades
        )
        midprice = None if None in (bid, ask) else (bid + ask) / 2
        expected.append(
            (*key[:2], at(start_us), *totals, bid, bid_size, ask, ask_size, midprice)
        )
    assert_same_rows(Store(spark, output).read("bars"), expected)
    assert (
        Store(spark, output).read("late").count()
        == sum(map(len, feeds)) - len(trades) - len(books)
        > 0
    )


def test_orders_stay_pending_until_execution_tick(
    spark, odd_dir, odd_rows, run_with_a_crash, as_files
):
    tables = ("order_events", "quote_ticks")
    sources = {name: as_files(odd_rows[name]) for name in tables}
    output = run_with_a_crash(orders.stream_order_executions, **sources)
    valid_sql = f"FROM ({load_statement('distinct_ticks')}) WHERE {ON_TIME_PREDICATE} AND midprice > 0 AND spread > 0"
    valid_ticks = fetch_rows(odd_dir, f"{valid_sql} ORDER BY ts, tick_id")
    expected = []
    for order in fetch_rows(
        odd_dir, f"SELECT DISTINCT * FROM order_events WHERE {ON_TIME_PREDICATE}"
    ):
        match [
            tick
            for tick in valid_ticks
            if tick["symbol"] == order["symbol"] and tick["ts"] > order["ts"]
        ]:
            case [_, tick, *_]:
                sign = {"bid": -1, "ask": 1}[order["side"]]
                distance = order["distance"]
                price = (
                    None
                    if distance is None
                    else tick["midprice"] + sign * (tick["spread"] / 2 + distance)
                )
                expected.append(
                    (
                        order["order_id"],
                        order["symbol"],
                        "executed",
                        tick["tick_id"],
                        tick["ts"],
                        price,
                    )
                )
            case _:
                expected.append(
                    (order["order_id"], order["symbol"], "pending", None, None, None)
                )
    assert {row[2] for row in expected} == {"executed", "pending"}
    assert_same_rows(Store(spark, output).read("orders"), expected)


def test_position_alert_fires_on_each_new_limit_breach(spark, run_with_a_crash):
    def make_fill(order_id: int, side: str, qty: float, price: float = 10.0) -> dict:
        timestamps = dict(ts=at(0), received_at=at(MIDNIGHT_US + order_id))
        return dict(
            order_id=order_id,
            run_id=1,
            symbol="A",
            side=side,
            qty=qty,
            price=price,
            filled=True,
            **timestamps,
        )

    files = [
        [make_fill(1, "bid", 150), make_fill(2, "bid", 1)],
        [make_fill(2, "bid", 1), make_fill(3, "bid", 1), make_fill(4, "ask", 2)],
        [make_fill(1, "bid", 150), make_fill(5, "ask", 1, price=1.0)],
    ]
    store = Store(
        spark, run_with_a_crash(orders.stream_position_alerts, order_events=files)
    )
    expected = [(2, "inventory", 151.0), (5, "loss", 149.0)]
    assert_same_rows(
        store.read("alerts").select("order_id", "reason", "inventory"), expected
    )


def test_episodes_are_logged_at_first_terminal_step(spark, run_with_a_crash):
    def make_step(
        episode: int, t: int, inventory: float, pnl: float, done: bool = False
    ) -> dict:
        flags = dict(
            filled_bid=int(t == 0),
            filled_ask=int(t == 0),
            is_terminated=done,
            is_truncated=False,
        )
        return dict(
            run_id=7, episode=episode, t=t, inventory=inventory, cum_pnl=pnl, **flags
        )

    files = [
        [make_step(0, 0, 1, 1, done=True), make_step(3, 0, 0, 9)],
        [make_step(3, 2, 99, 99), make_step(3, 1, 4, 2, done=True)],
        [
            make_step(3, 3, 99, 99, done=True),
            make_step(4, 0, 1, 1),
            make_step(5, 0, 6, -1, done=True),
            make_step(6, 0, 1, 1),
        ],
    ]
    output = run_with_a_crash(episodes.stream_episode_log, step_traces=files)
    expected = [
        (7, 0, 1, 1, 1.0, 1.0, 0.0, 1.0, 0.0, 2),
        (7, 3, 2, 2, 2.0, 2.0, 4.0, 0.5, 7.0, 2),
        (7, 5, 3, 1, -1.0, 6.0, 0.0, 1.0, 0.0, 2),
    ]
    assert_same_rows(Store(spark, output).read("log"), expected)
    assert all(
        path.read_text().startswith("run_id,episode,log_no,")
        for path in Path(output).rglob("part-*.csv")
    )


def make_on_time_row(seconds: float, symbol: str = "A", **fields) -> dict:
    """Build a row for any feed, with its arrival time equal to its event time."""
    ts_us = MIDNIGHT_US + round(seconds * 10**6)
    return (
        dict(
            exchange="x",
            symbol=symbol,
            ts_us=ts_us,
            received_us=ts_us,
            ts=at(ts_us),
            received_at=at(ts_us),
        )
        | fields
    )


def make_late_arrival_batches(make_row) -> list[list[dict]]:
    """Build batches with `make_row(id, seconds, symbol)`. The last is read three hours late and has a duplicate row."""
    newer_batches = [
        [make_row(2, THREE_HOURS, "A")],
        [make_row(3, THREE_HOURS + 1, "B")],
    ]
    return [
        [make_row(1, 0.5, "A"), make_row(5, 0.5, "B")],
        *newer_batches,
        [make_row(4, 0.25, "A"), make_row(1, 0.5, "A")],
    ]


def read_latest_commit(spark, output: str, name: str):
    store = Store(spark, output)
    return store.history(name, after=store.version - 1)


def test_out_of_order_trades_are_deduplicated_and_rewrite_only_affected_bar(
    spark, run_with_a_crash
):
    files = make_late_arrival_batches(
        lambda row_id, *args: make_on_time_row(
            *args, trade_id=row_id, price=row_id, amount=1
        )
    )
    output = run_with_a_crash(bars.stream_trade_bars, trade_prints=files)
    bars_df = bars.read_trade_bars(spark, output).select(
        "symbol", "trade_count", "last_price", "vwap"
    )
    assert_same_rows(
        bars_df,
        [
            ("A", 2, 1.0, 2.5),
            ("A", 1, 2.0, 2.0),
            ("B", 1, 5.0, 5.0),
            ("B", 1, 3.0, 3.0),
        ],
    )
    assert read_latest_commit(spark, output, "bars").count() == 1


def test_out_of_order_ticks_are_deduplicated(spark, run_with_a_crash):
    files = make_late_arrival_batches(
        lambda row_id, *args: make_on_time_row(
            *args, tick_id=row_id, midprice=row_id, volume=row_id
        )
    )
    bars_df = bars.read_quote_bars(
        spark, run_with_a_crash(bars.stream_quote_bars, quote_ticks=files)
    )
    expected = [
        ("A", 2, 1.0, 5.0),
        ("A", 1, 2.0, 2.0),
        ("B", 1, 5.0, 5.0),
        ("B", 1, 3.0, 3.0),
    ]
    assert_same_rows(bars_df.select("symbol", "ticks", "midprice", "volume"), expected)


def test_out_of_order_fills_are_deduplicated_and_rewrite_only_affected_position(
    spark, run_with_a_crash
):
    files = make_late_arrival_batches(
        lambda row_id, *args: make_on_time_row(
            *args, order_id=row_id, run_id=1, side="bid", qty=60, price=1, filled=True
        )
    )
    output = run_with_a_crash(orders.stream_position_alerts, order_events=files)
    assert_same_rows(
        Store(spark, output).read("positions").select("symbol", "inventory"),
        [("A", 180.0), ("B", 120.0)],
    )
    assert_same_rows(
        Store(spark, output).read("alerts").select("order_id", "inventory"),
        [(4, 180.0)],
    )
    assert_same_rows(
        read_latest_commit(spark, output, "positions").select("symbol"), [("A",)]
    )


def test_idle_book_feed_does_not_rewrite_buffered_trades_or_bars(
    spark, run_with_a_crash
):
    book_files = [
        [
            make_on_time_row(0, snapshot_id=1, bids="[[9,1]]", asks="[[11,1]]"),
            make_on_time_row(0.15, snapshot_id=2, asks="[[13,1]]"),
        ]
    ]
    trade_files = [
        [make_on_time_row(seconds, trade_id=row_id, price=2, amount=row_id)]
        for row_id, seconds in enumerate((0.19, 500, 900), 1)
    ]
    output = run_with_a_crash(
        bars.stream_replay_bars, trade_prints=trade_files, book_snapshots=book_files
    )
    assert_same_rows(
        Store(spark, output).read("bars").select("notional", "midprice"),
        [(2.0, 10.0), (4.0, 11.0), (6.0, 11.0)],
    )
    assert [
        read_latest_commit(spark, output, name).count()
        for name in ("held_trades", "bars")
    ] == [1, 1]


def test_idle_tick_feed_does_not_rewrite_pending_orders(spark, run_with_a_crash):
    tick_files = [
        [make_on_time_row(i, tick_id=i, midprice=10 + i, spread=2) for i in range(3)]
    ]
    order_files = [
        [
            make_on_time_row(seconds, order_id=seconds, side="bid", distance=0.5)
            for seconds in times
        ]
        for times in ([0, 1, 5], [500], [900])
    ]
    output = run_with_a_crash(
        orders.stream_order_executions, order_events=order_files, quote_ticks=tick_files
    )
    expected = [
        (0, 2, 10.5),
        *[(order_id, None, None) for order_id in (1, 5, 500, 900)],
    ]
    assert_same_rows(
        Store(spark, output)
        .read("orders")
        .select("order_id", "exec_tick_id", "quote_price"),
        expected,
    )
    assert [
        read_latest_commit(spark, output, name).count()
        for name in ("held_orders", "orders")
    ] == [1, 1]


@pytest.mark.parametrize("idle", ["trades", "book", "orders", "ticks"])
def test_rows_buffered_for_idle_feed_are_not_reread(
    spark, run_with_a_crash, monkeypatch, idle
):
    def spy_on_rows(backlog, feed, *args):
        backlog_df = original_rows(backlog, feed, *args)
        if "batch" in backlog.draft.notes:
            row_counts.append(backlog_df.count())
        return backlog_df

    def make_files(feed):
        id_columns = ("trade_id", "snapshot_id", "order_id", "tick_id")
        fields = dict(side="bid", midprice=1, spread=1)
        times_by_file = [[0]] if feed == idle else [[1, 2, 100], [500], [900]]
        return [
            [
                make_on_time_row(
                    seconds, **dict.fromkeys(id_columns, seconds), **fields
                )
                for seconds in times
            ]
            for times in times_by_file
        ]

    original_rows = ordering.Backlog.rows
    row_counts = []
    monkeypatch.setattr(ordering.Backlog, "rows", spy_on_rows)
    if idle in ("trades", "book"):
        run_with_a_crash(
            bars.stream_replay_bars,
            trade_prints=make_files("trades"),
            book_snapshots=make_files("book"),
        )
    else:
        run_with_a_crash(
            orders.stream_order_executions,
            order_events=make_files("orders"),
            quote_ticks=make_files("ticks"),
        )
    assert max(row_counts) <= 1


def test_paper_trading_resumes_mid_episode_with_identical_steps(
    spark, odd_dir, odd_rows, run_with_a_crash
):
    def rescale_time(agent):
        return lambda state: agent(
            SimpleNamespace(**vars(state) | {"t": state.t * 1000 / 150})
        )

    market = dataclasses.replace(
        REPLAY, episode_length=150, warmup=60, fill_model=lambda distance, vol: 0.3
    )
    checkpoints_path = table_path(odd_dir, "policy_checkpoints")
    job = functools.partial(
        paper.stream_paper_trades, checkpoints=checkpoints_path, settings=market
    )
    output = run_with_a_crash(
        job, quote_ticks=in_arrival_order(odd_rows["quote_ticks"], 4)
    )

    agents = plain.RULE_BASED_AGENTS | {
        "PPO": plain.make_replay_policy(max(load_checkpoints(odd_dir).items())[1])
    }
    valid_sql = (
        f"FROM ({load_statement('distinct_ticks')}) WHERE midprice > 0 AND spread > 0"
    )
    expected = []
    on_time_ticks = fetch_rows(
        odd_dir, f"{valid_sql} AND {ON_TIME_PREDICATE} ORDER BY symbol, ts, tick_id"
    )
    for symbol, series in itertools.groupby(
        on_time_ticks, operator.itemgetter("symbol")
    ):
        for (episode_id, episode), name in itertools.product(
            enumerate(itertools.batched(list(series)[60:], 150)), agents
        ):
            prices = [(tick["midprice"], tick["spread"]) for tick in episode]
            rules = dataclasses.replace(plain.REPLAY_MARKET, chance=market.fill_model)
            for tick, step in zip(
                episode,
                plain.simulate_episode(
                    (symbol, episode_id), prices, rescale_time(agents[name]), rules
                ),
            ):
                actions = [
                    step[column] for column in ("bid_off", "ask_off", "size_idx")
                ]
                quotes = [
                    step["mid"] + sign * (tick["spread"] + offset) / 2
                    for sign, offset in zip((-1, 1), actions)
                ]
                outcome = [
                    step[column]
                    for column in "filled_bid filled_ask inventory cash pnl stopped".split()
                ]
                step_key = (
                    name,
                    symbol,
                    episode_id,
                    step["t"],
                    tick["tick_id"],
                    tick["ts"],
                )
                expected.append((*step_key, *actions, *quotes, *outcome))
    assert_same_rows(paper.read_paper_steps(spark, output), expected)
    assert any(row[-1] for row in expected)
    store = Store(spark, output)
    episode = ["agent", "symbol", "episode"]
    batch_counts = (
        store.history("steps")
        .select(*episode, "version")
        .distinct()
        .groupBy(*episode)
        .count()
    )
    assert batch_counts.where("count > 1").count() > 0
    late_ids = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT tick_id {valid_sql} AND NOT {ON_TIME_PREDICATE}")
        .fetchall()
    )
    assert_same_rows(store.read("late").select("tick_id"), late_ids)


@pytest.fixture
def watch(spark, tmp_path):
    """Write tick files, then run the stall alert stream from its checkpoint until they are processed."""
    file_counter = itertools.count(1)

    def run(*files: list[dict]) -> str:
        (tmp_path / "in").mkdir(exist_ok=True)
        for rows, file_index in zip(files, file_counter):
            pq.write_table(
                to_arrow_table("quote_ticks", rows),
                path := tmp_path / "in" / f"{file_index}.parquet",
            )
            os.utime(path, (file_index, file_index))
        await_queries(
            stalls.stream_stall_alerts(
                spark,
                str(tmp_path / "in"),
                str(tmp_path / "out"),
                TriggerSettings(1, partitions=2),
            )
        )
        return str(tmp_path / "out")

    return run


def test_timer_emits_each_stall_once_across_restarts_with_bounded_state(spark, watch):
    def read_events(output):
        events_df = stalls.read_stall_events(spark, output).where("symbol = 'A'")
        seconds_expr = f"(resumed_us - {MIDNIGHT_US}) / 1e6 AS at"
        return to_tuples(
            events_df.selectExpr("event", "last_tick_id", seconds_expr).orderBy(
                "last_tick_id", "at"
            )
        )

    def make_heartbeats(start, end):
        return [
            make_on_time_row(seconds, "B", tick_id=1000 + seconds)
            for seconds in range(start, end + 1)
        ]

    assert (
        read_events(
            watch(
                [
                    make_on_time_row(0, tick_id=2),
                    make_on_time_row(10, tick_id=4),
                    make_on_time_row(10, tick_id=3),
                    *make_heartbeats(0, 80),
                ]
            )
        )
        == []
    )
    assert read_events(watch(make_heartbeats(81, 81))) == [("stalled", 4, None)]
    late_tick = make_on_time_row(15, tick_id=5) | {
        "received_at": at(MIDNIGHT_US + 90 * 10**6)
    }
    assert read_events(watch([late_tick, *make_heartbeats(82, 99)])) == [
        ("stalled", 4, None)
    ]
    output = watch(
        [
            *[
                make_on_time_row(seconds, tick_id=seconds)
                for seconds in range(100, 1000, 20)
            ],
            *make_heartbeats(100, 1000),
        ]
    )
    assert read_events(output)[:3] == [
        ("stalled", 4, None),
        ("resumed", 4, 100),
        ("stalled", 100, None),
    ]
    assert read_events(output)[3] == ("resumed", 100, 120)
    assert (
        len(set(read_events(output))) == len(read_events(output))
        and stalls.read_open_bursts(spark, output).count() <= 5
    )


def test_stalls_match_gaps_between_on_time_ticks(
    spark, odd_dir, odd_rows, watch, as_files
):
    sql = f"SELECT symbol, ts, max(tick_id) AS id FROM quote_ticks WHERE {ON_TIME_PREDICATE} GROUP BY ALL ORDER BY ALL"
    on_time_ticks = fetch_rows(odd_dir, sql)
    max_ts = max(tick["ts"] for tick in on_time_ticks)
    timeout = timedelta(seconds=10)
    expected = []
    for tick, next_tick in itertools.pairwise([*on_time_ticks, {"symbol": None}]):
        resumed_at = next_tick["ts"] if next_tick["symbol"] == tick["symbol"] else None
        if (resumed_at or max_ts) - tick["ts"] > timeout:
            gap_us = resumed_at and (resumed_at - tick["ts"]) // timedelta.resolution
            outcome = resumed_at, gap_us, "resumed" if resumed_at else "open"
            expected.append((*tick.values(), tick["ts"] + timeout, *outcome))
    assert {row[-1] for row in expected} == {"resumed", "open"}
    assert_same_rows(
        stalls.read_stalls(spark, watch(*as_files(odd_rows["quote_ticks"]))), expected
    )


def test_empty_stream_has_no_stalls(spark, watch):
    assert (
        stalls.read_stalls(spark, watch()).isEmpty()
        and stalls.read_stalls(spark, watch([])).isEmpty()
    )
