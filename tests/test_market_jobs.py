"""Tests for market data ingestion and conversion jobs, covering outputs, reruns and restarts."""

import gzip
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelab.operators.replay import trade_book_replay
from quotelab.plans.market import ingest, replay, sessions
from quotelab.plans.market.candles import build_candle_features, merge_candles
from quotelab.plans.statements import load_statement
from quotelab.sources.store import Draft, Store
from quotelab.sources.tables import read_table, table_path, table_paths
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import MIDNIGHT, MIDNIGHT_US

TRADE_HEADER = "trade_id,file_id,exchange,symbol,ts_us,received_us,side,price,amount"
BOOK_HEADER = "snapshot_id,file_id,exchange,symbol,ts_us,received_us,bids,asks"


def write_landing_file(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join([*lines, ""]).encode()))
    return path


def write_daily_landing_file(
    root: Path, symbol: str, dataset: str, *offsets_ms: int
) -> Path:
    header, payload = (
        (TRADE_HEADER, "buy,10,2")
        if dataset == "trades"
        else (BOOK_HEADER, '"[[9,1]]","[[11,1]]"')
    )
    lines = [
        f"{i},,north,{symbol},{MIDNIGHT_US + 1000 * ms},0,{payload}"
        for i, ms in enumerate(offsets_ms)
    ]
    return write_landing_file(
        root / "north" / symbol / dataset / f"{symbol}_{dataset}_2024-03-02.csv.gz",
        header,
        *lines,
    )


def test_trade_ingest_quarantines_invalid_rows_and_adds_only_new_trades(
    spark, tmp_path
):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    # The malformed line is synthetic test data.
    lines = [
        "1,1,x,A,5,6, Buy ,2,3",
        "1,1,x,A,5,6, Buy ,2,3",
        "2,1,x,A,5,6,,NaN,3",
        "?,1,x,A,noon,6,buy,2,3",
    ]
    write_landing_file(source / "a.csv.gz", TRADE_HEADER, *lines)
    ingest.ingest_trades(spark, str(source), output)
    write_landing_file(
        source / "b.csv.gz",
        TRADE_HEADER,
        "3,2,x,A,7,8,sell,2,0",
        "4,2,x,A,7,8,sell,2,1",
    )
    ingest.ingest_trades(spark, str(source), output)
    store = Store(spark, output)
    assert_same_rows(
        store.read("trades").select("trade_id", "side", "notional"),
        [(1, "buy", 6.0), (4, "sell", 2.0)],
    )
    expected_quarantine = [(2, "bad_price"), (3, "bad_amount"), (None, "malformed")]
    assert_same_rows(
        store.read("quarantine").select("trade_id", "status"), expected_quarantine
    )


def test_book_ingest_keeps_snapshots_with_malformed_levels(spark, tmp_path):
    # The truncated bid levels are synthetic test data.
    write_landing_file(
        tmp_path / "in" / "a.csv.gz",
        BOOK_HEADER,
        '1,1,x,A,5,6,"[[9,1],[8","[\n[11,2]]"',
    )
    for _ in range(2):
        stored_df = ingest.ingest_books(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_rows(
        stored_df.select("best_bid", "bid_levels", "best_ask", "ask_levels"),
        [(None, None, 11.0, 1)],
    )


def test_replay_job_applies_bin_width_and_reports_output_stats(spark, tmp_path):
    trades_path = write_daily_landing_file(tmp_path, "A", "trades", 8_000, 30_000)
    books_path = write_daily_landing_file(tmp_path, "A", "book", 5_000, 25_000)
    output = str(tmp_path / "out")
    replay.build_trade_book_replay(
        spark,
        str(trades_path),
        str(books_path),
        output,
        7_000,
        "csv",
        folder_per_symbol=True,
    )
    stored_df = replay.read_session(spark, output, "north", "A", date(2024, 3, 2))
    expected = [
        (MIDNIGHT + timedelta(seconds=s), amount)
        for s, amount in ((7, 2.0), (14, 0.0), (21, 0.0), (28, 2.0))
    ]
    assert_same_rows(stored_df.select("ts", "amount"), expected)
    assert all(
        "/exchange=north/session_date=2024-03-02/symbol=A/" in path
        for path in stored_df.inputFiles()
    )
    report = Store(spark, output).notes["report"]
    assert (report["row_count"], report["first_ts"], report["mean_spread"]) == (
        4,
        "2024-03-02T00:00:07+00:00",
        2,
    )


def test_batch_conversion_reports_all_sessions_and_overwrites_on_rerun(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    for symbol in ("GOOD é+%", "LONE", "CUT", "BENT", "LATER"):
        write_daily_landing_file(source, symbol, "trades", 0, 250)
        if symbol != "LONE":
            write_daily_landing_file(source, symbol, "book_snapshot_25", 0, 150)
    write_daily_landing_file(source, "GOOD é+%", "book_snapshot_5", 0, 9_000)
    # These two files are deliberately corrupted for this test.
    truncated_file = write_daily_landing_file(
        source, "CUT", "book_snapshot_25", *range(5_000)
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-200])
    trade_lines = [
        f"1,,north,BENT,{ts_us},0,buy,1,1" for ts_us in ("noon", MIDNIGHT_US)
    ]
    write_landing_file(
        write_daily_landing_file(source, "BENT", "trades"), TRADE_HEADER, *trade_lines
    )

    report_df = sessions.convert_sessions(spark, str(source), output)
    expected = [
        ("GOOD é+%", "written", 3),
        ("LATER", "written", 3),
        ("LONE", "no_book", 0),
    ]
    expected += [("CUT", "failed", 0), ("BENT", "written", 2)]
    assert_same_rows(report_df.select("symbol", "status", "replay_rows"), expected)
    assert "CUT_book_snapshot_25" in report_df.where("symbol = 'CUT'").first().error
    assert_same_rows(
        report_df.where("bad_lines > 0").select("symbol", "bad_lines"), [("BENT", 1)]
    )
    expected_bad_lines = [
        ("north/BENT/trades/BENT_trades_2024-03-02.csv.gz", 1, "bad_value")
    ]
    assert_same_rows(
        Store(spark, output).read("bad_lines").select("file_path", "line_no", "status"),
        expected_bad_lines,
    )

    write_daily_landing_file(source, "LATER", "book_snapshot_25", 150)
    rerun_df = sessions.convert_sessions(
        spark, str(source), output, exchange="north", symbol="LATER"
    )
    assert_same_rows(rerun_df.select("symbol", "status"), [("LATER", "empty")])
    write_daily_landing_file(source, "BENT", "trades").write_bytes(b"no longer gzip")
    rerun_df = sessions.convert_sessions(
        spark, str(source), output, exchange="north", symbol="BENT"
    )
    assert rerun_df.first().status == "failed"
    totals_df = (
        Store(spark, output)
        .read("replay")
        .groupBy("symbol")
        .agg(F.count("*"), F.sum("amount"))
    )
    assert_same_rows(totals_df, [("GOOD é+%", 3, 4.0), ("BENT", 2, 1.0)])


def test_refresh_recovers_from_interrupt_without_rewriting_existing_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    inputs = table_paths(odd_dir, "landed_files", "trade_prints", "book_snapshots")
    output = str(tmp_path)
    sessions.refresh_replay(spark, *inputs, output, landed_before=MIDNIGHT)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        original_upsert = Draft.upsert
        patch.setattr(
            Draft,
            "upsert",
            lambda *args, **kwargs: raise_interrupt(original_upsert(*args, **kwargs)),
        )
        sessions.refresh_replay(spark, *inputs, output)
    assert sessions.refresh_replay(spark, *inputs, output).count() > 0
    assert sessions.refresh_replay(spark, *inputs, output).count() == 0
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}
    stored_df = Store(spark, output).read("replay").drop("session_date")
    assert_matches_sql(stored_df, load_statement("trade_book_replay_etl"), odd_dir)


def test_candle_upsert_handles_late_and_duplicate_batches(spark, odd_dir, tmp_path):
    candles_df = read_table(spark, odd_dir, "kline_bars")
    candles_df.where(
        candles_df.fetched_at > MIDNIGHT + timedelta(days=1)
    ).write.parquet(str(tmp_path / "newest"))
    for source in (str(tmp_path / "newest"), table_path(odd_dir, "kline_bars")):
        stored_df = merge_candles(spark, source, str(tmp_path / "out"))
    assert_matches_sql(
        stored_df.drop("fetched_at"), load_statement("kline_upsert"), odd_dir
    )


def test_candle_features_warm_up_within_date_range(spark, odd_dir, tmp_path):
    day = MIDNIGHT.date()
    features = build_candle_features(
        spark, table_path(odd_dir, "kline_bars"), str(tmp_path), day, day
    ).toArrow()
    assert min(features["open_ts"].to_pylist()) >= MIDNIGHT + timedelta(minutes=20)
    assert Store(spark, tmp_path).notes["report"]["row_count"] == len(features)


def test_splitting_sessions_into_blocks_does_not_change_replay(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("quotelab.operators.replay.BINS_PER_TASK", 7)
    assert_matches_sql(
        replay.trade_book_replay_etl(spark, odd_dir),
        load_statement("trade_book_replay_etl"),
        odd_dir,
    )


def test_session_with_millisecond_bins_spans_multiple_partitions(table):
    session = dict(exchange="x", symbol="A")
    books_df = table(
        "book_snapshots",
        [dict(snapshot_id=1, ts_us=0, bids="[[9,1]]", asks="[[11,1]]", **session)],
    )
    trades_df = table(
        "trade_prints",
        [dict(trade_id=ts_us, ts_us=ts_us, **session) for ts_us in (0, 4 * 10**9)],
    )
    partition_sizes = (
        trade_book_replay(trades_df, books_df, 1000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) > 1
        and sum(count for _, count in partition_sizes) == 4_000_001
    )


def test_partition_count_scales_with_output_bins_not_input_rows(table):
    feeds = [dict(exchange="x", symbol=f"S{i}") for i in range(16)]
    books_df = table(
        "book_snapshots",
        [
            dict(snapshot_id=1, ts_us=0, bids="[[9,1]]", asks="[[11,1]]", **f)
            for f in feeds
        ],
    )
    trades_df = table(
        "trade_prints",
        [
            dict(trade_id=ts_us, ts_us=ts_us, **f)
            for f in feeds
            for ts_us in (0, 6 * 10**9)
        ],
    )
    partition_sizes = [
        count
        for _, count in trade_book_replay(trades_df, books_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 16 * 60_001 and max(partition_sizes) <= 400_000


def test_replay_is_independent_of_partition_count(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        "quotelab.operators.replay._extent", lambda *_: (2_000_000, 2_000_000)
    )
    assert_matches_sql(
        replay.trade_book_replay_etl(spark, odd_dir),
        load_statement("trade_book_replay_etl"),
        odd_dir,
    )
