"""Tests for ingesting raw files and API responses from external systems. All inputs, valid or corrupt, are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.errors import PythonException

from quotelab.plans.experiments import results
from quotelab.plans.market import candles, ingest, replay, sessions
from quotelab.sources import delivered
from quotelab.sources.store import Store
from quotelab.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.odd_tables import MIDNIGHT, MIDNIGHT_US
from tests.test_market_jobs import write_landing_file, write_daily_landing_file

TRADE_HEADER = "timestamp,symbol,exchange,amount,price,side"


def test_vendor_files_get_stable_ids_and_feed_the_replay_job(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_landing_file(
        source / "trades/1.csv.gz", TRADE_HEADER, "0,A,x,2,10, BUY", "0,A,x,2,10, BUY"
    )
    write_landing_file(
        source / "trades/2.csv.gz",
        "side,extra,price,amount,exchange,symbol,timestamp",
        ",?,NaN,1,x,A,5",
    )
    write_landing_file(
        source / "book/1.csv.gz",
        "asks,bids,timestamp,symbol,exchange",
        *[f'"[[{ask},\n1]]","[[9,1]]",0,A,x' for ask in (13, 11)],
    )
    (source / "trades/3.csv.gz").touch()
    (source / "trades/4.csv.gz").write_bytes(gzip.compress(b""))
    write_landing_file(source / "trades/5.csv.gz", "timestamp,symbol", "0,A")
    truncated_file = write_landing_file(
        source / "trades/6.csv.gz",
        TRADE_HEADER,
        *[f"{ts},A,x,1,1,buy" for ts in range(500_000)],
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-100])
    write_landing_file(source / "stray.csv.gz", TRADE_HEADER)

    for _ in range(2):
        lines_df = ingest.import_vendor_files(spark, str(source), output)
    expected = [
        ("trades", 1, 1, "buy", 10.0, None),
        ("trades", 1, 2, "buy", 10.0, None),
        ("trades", 2, 1, "unknown", None, None),
    ]
    expected += [("book", 1, 1, None, None, 13.0), ("book", 1, 2, None, None, 11.0)]
    assert_same_rows(
        lines_df.select("feed", "file_id", "line_no", "side", "price", "best_ask"),
        expected,
    )
    assert spark.read.parquet(f"{output}/trade_prints").count() == 3
    rejected = dict(Store(spark, output).read("rejected").collect())
    assert rejected.keys() == {"trades/5.csv.gz", "trades/6.csv.gz", "stray.csv.gz"}
    assert "price" in rejected["trades/5.csv.gz"]
    replay_df = replay.build_trade_book_replay(
        spark, output, output, str(tmp_path / "replay")
    )
    assert_same_rows(replay_df.select("amount", "best_ask"), [(5.0, 11.0)])


def test_salvage_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    status_by_line = {
        '0,A,x,2,10,"buy': "open_quote",
        '0,A,x,2,1e1,"b,""y"""': "ok",
        "0,A,x,2,10": "field_count",
        "0,A,x,2,10,buy,x": "field_count",
        '0,A,x,2,10,buy,"x""': "open_quote",
        '"5",A,x,,NaN,se"ll': "ok",
        **{f"{ts},A,x,2,10,buy": "bad_value" for ts in ("n/a", "", "1.5", "9" * 20)},
        **{f"0,A,x,{amount},10,buy": "bad_value" for amount in ("two", "2d", '"1,5"')},
        "7,A,x,.5,10, Sell": "ok",
    }
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_landing_file(
        source / "trades/1.csv.gz",
        TRADE_HEADER,
        "",
        *[f"{line}\r" for line in status_by_line],
    )
    ask_levels = ",".join(["[11,1]"] * 50_000)
    write_landing_file(
        source / "book/1.csv.gz",
        "asks,more,bids,timestamp,symbol,exchange",
        '"[[',
        f'"[{ask_levels}]",,"[[9,1]]",0,A,x',
    )
    truncated_file = write_landing_file(
        source / "trades/2.csv.gz",
        TRADE_HEADER,
        *[f"{ts},B,x,1,1,buy" for ts in range(200_000)],
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-100])
    write_landing_file(source / "trades/3.csv.gz", "timestamp", "0")
    (source / "trades/4.csv.gz").touch()

    lines_df = ingest.salvage_vendor_files(spark, str(source), output).where(
        "feed = 'trades' AND file_id = 1"
    )
    assert_same_rows(
        lines_df.select("line_no", "status"), enumerate(status_by_line.values(), 1)
    )
    expected_values = [
        ("unknown", 10.0, 2.0),
        ("unknown", None, None),
        ("sell", 10.0, 0.5),
    ]
    assert_same_rows(
        lines_df.where("symbol IS NOT NULL").select("side", "price", "amount"),
        expected_values,
    )
    store = Store(spark, output)
    malformed_lines = [
        ("trades/1.csv.gz", line_no, *item)
        for line_no, item in enumerate(status_by_line.items(), 1)
        if item[1] != "ok"
    ]
    quarantine_df = store.read("quarantine").select("name", "line_no", "text", "status")
    assert_same_rows(
        quarantine_df, [*malformed_lines, ("book/1.csv.gz", 1, '"[[', "open_quote")]
    )
    report = {
        row.name: (row.sound_lines, row.bad_lines, bool(row.error))
        for row in store.read("files").collect()
    }
    assert (
        report.pop("trades/2.csv.gz") > (100_000,)
        and store.read("files").where("error IS NOT NULL").count() == 2
    )
    assert sorted(report.values()) == [
        (0, 0, False),
        (0, 0, True),
        (1, 1, False),
        (3, 11, False),
    ]
    replay_df = replay.read_session(spark, output, "x", "A", date(1970, 1, 1))
    assert_same_rows(replay_df.select("amount", "midprice"), [(2.5, 10.0)])


def test_long_headers_and_lines_do_not_drop_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delivered, "BLOCK_BYTES", 2**12)
    extra_columns = range(30_000)
    write_landing_file(
        tmp_path / "wide.csv.gz",
        ",".join([*map("c{}".format, extra_columns), "x" * 200_000, "id"]),
        "," * 30_001 + "7",
    )
    lines = [f"{row_id},{'x' * 10**6 * (row_id == 2500)}" for row_id in range(1, 5000)]
    write_landing_file(tmp_path / "long.csv.gz", "id,note", *lines)
    parsed_df, failures_df = delivered.read_csv_files(
        delivered.list_files(spark, str(tmp_path)), "id bigint", ["id"]
    )
    assert_same_rows(
        parsed_df.select("line_no", "id"),
        [(1, 7), *zip(range(1, 5000), range(1, 5000))],
    )
    assert failures_df.isEmpty()


def test_storage_error_fails_job_instead_of_rejecting_file(spark, tmp_path):
    files_df = spark.createDataFrame(
        [(f"{tmp_path}/unreachable.csv.gz", "unreachable.csv.gz")], ["path", "name"]
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        delivered.read_csv_files(files_df, "id bigint", ["id"])


def test_convert_sessions_handles_empty_files_and_missing_id_columns(spark, tmp_path):
    for symbol, content in (("ZERO", b""), ("HOLLOW", gzip.compress(b""))):
        write_daily_landing_file(tmp_path / "in", symbol, "trades", 0)
        write_daily_landing_file(
            tmp_path / "in", symbol, "book_snapshot_5"
        ).write_bytes(content)
    write_daily_landing_file(tmp_path / "in", "BARE", "book_snapshot_5", 0)
    lines = [f"north,BARE,{MIDNIGHT_US},buy,10,2"] * 2
    write_landing_file(
        write_daily_landing_file(tmp_path / "in", "BARE", "trades"),
        "exchange,symbol,ts_us,side,price,amount",
        *lines,
    )
    report_df = sessions.convert_sessions(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_same_rows(
        report_df.select("symbol", "status"),
        [("ZERO", "empty"), ("HOLLOW", "empty"), ("BARE", "written")],
    )
    assert_same_rows(
        Store(spark, tmp_path / "out").read("replay").select("amount"), [(4.0,)]
    )


def test_episode_logs_derive_run_name_from_filename_and_match_columns_by_name(
    spark, odd_dir, tmp_path
):
    file_contents = {
        "run_20240227_101500.csv": "episode,pnl,episode_length\n0,NaN,10.0\n1,,5\n1,,5\n\n",
        "run_3.csv": 'extra,"pnl",episode\r\n9,-2.5e1,1\r\n',
        "run_bent.csv": "episode,pnl\n0,1\n1.5,1\n",
        "run_other.csv": "pnl\n1\n",
        "run_empty.csv": "",
        "notes.txt": "not a log",
    }
    (source := tmp_path / "logs").mkdir()
    for name, text in file_contents.items():
        (source / name).write_text(text)
    for _ in range(2):
        episodes_df = results.import_episode_logs(
            spark, str(source), str(tmp_path / "out")
        )
    expected = [
        ("20240227_101500", 0, None, 10),
        ("20240227_101500", 1, None, 5),
        ("3", 1, -25.0, None),
    ]
    assert_same_rows(
        episodes_df.select("run_name", "episode", "pnl", "episode_length"), expected
    )
    store = Store(spark, tmp_path / "out")
    assert_same_rows(
        store.read("summary").select(
            "runs", "total_episodes", "total_steps", "best_pnl"
        ),
        [(2, 3, 15, -25.0)],
    )
    assert_same_rows(
        store.read("rejected").select("name"), [("run_bent.csv",), ("run_other.csv",)]
    )

    report_df = results.report_episode_logs(
        spark,
        str(source),
        table_path(odd_dir, "strategy_runs"),
        str(tmp_path / "report"),
    )
    assert_same_rows(report_df.select("runs", "mean_pnl"), [(1, -25.0)])
    assert Store(spark, tmp_path / "report").read("rejected").count() == 3


def test_exchange_responses_parse_into_mergeable_candles(spark, tmp_path):
    quoted_candle = (
        '[60000, "1", "3", "0.5", "2", "n/a", 119999, "140", "9", null, "60", "0"]'
    )
    numeric_candle = (
        "[60000, 1, 12345678.5, 0.00000001, 2, 70, 119999, 140, 9, 30, 60, 0]"
    )
    bodies = {
        "A": f"[{quoted_candle},\n {numeric_candle}]",
        "empty": "[]",
        "short": "[[1, 2]]",
        "cut": f"[{numeric_candle}",
        "more": "[] x",
    }
    bodies |= {"object": '{"code": -1}', "hole": "[null]", "none": None}
    responses_df = spark.createDataFrame(
        [(symbol, MIDNIGHT, body) for symbol, body in bodies.items()],
        candles.RESPONSE_SCHEMA,
    )
    responses_df.write.parquet(str(tmp_path / "in"))
    candles_df = candles.ingest_responses(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    expected = [(0, 3.0, 0.5, None, 9, 60001), (1, 12345678.5, 1e-8, 70.0, 9, 60001)]
    assert_same_rows(
        candles_df.select(
            "candle_no", "high_px", "low_px", "volume", "trade_count", "next_start_ms"
        ),
        expected,
    )
    rejected = {
        row.symbol for row in Store(spark, tmp_path / "out").read("rejected").collect()
    }
    assert rejected == bodies.keys() - {"A", "empty"}
    assert_same_rows(
        candles.merge_candles(
            spark, str(tmp_path / "out"), str(tmp_path / "merged")
        ).select("volume"),
        [(70.0,)],
    )
