"""Tests for output directories and file formats."""

import math
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotelab import session
from quotelab.sources import files
from quotelab.sources.store import Store, compact, compact_versions, publish
from tests.comparison import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def test_append_replace_and_upsert_before_and_after_compaction(spark, tmp_path, pairs):
    for df in (pairs(("a", 1), ("a", 2), ("", 3)), pairs(("a", 4), ("007", 5))):
        with Store(spark, tmp_path).commit() as txn:
            txn.append("log", df)
            txn.replace("snapshot", df, "json")
            txn.upsert("table", df, ["key"], "csv", partition_by=["key"])
    for num_versions in (2, 1):
        store = Store(spark, tmp_path)
        assert len(store.datasets["table"].versions) == num_versions
        assert store.read("log").count() == 5
        assert_same_rows(store.read("snapshot"), [("a", 4), ("007", 5)])
        assert_same_rows(store.read("table"), [("", 3), ("a", 4), ("007", 5)])
        compact(spark, tmp_path)


def test_interrupted_transaction_leaves_store_unchanged(spark, tmp_path, pairs):
    publish(pairs(("a", 1)), tmp_path, "table")
    with pytest.raises(KeyboardInterrupt), Store(spark, tmp_path).commit() as txn:
        txn.append("table", pairs(("b", 2)))
        txn.notes["seen"] = True
        raise KeyboardInterrupt
    assert Store(spark, tmp_path).notes == {}
    with Store(spark, tmp_path).commit() as txn:
        txn.append("table", pairs(("b", 2)))
    assert_same_rows(Store(spark, tmp_path).read("table"), [("a", 1), ("b", 2)])


def test_second_concurrent_commit_is_rejected(spark, tmp_path, pairs):
    with pytest.raises(OSError, match="another job"), Store(
        spark, tmp_path
    ).commit() as slow_txn:
        publish(pairs(("quick", 1)), tmp_path, "table")
        slow_txn.append("table", pairs(("slow", 2)))
    assert_same_rows(Store(spark, tmp_path).read("table"), [("quick", 1)])


def test_compacting_recent_versions_preserves_older_versions(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    for df in (pairs(("a", 1), ("b", 1)), pairs(("b", 2), ("c", 2)), pairs(("c", 3))):
        with store.commit() as txn:
            txn.upsert("table", df, ["key"])
    compact_versions(store, after=1)
    assert store.datasets["table"].versions == [1, 4]
    assert_same_rows(store.read("table"), [("a", 1), ("b", 2), ("c", 3)])


def test_append_rejects_partitioning_change(spark, tmp_path, pairs):
    publish(pairs(("a", 1)), tmp_path, "table")
    with pytest.raises(ValueError, match="stored as parquet"), Store(
        spark, tmp_path
    ).commit() as txn:
        txn.append("table", pairs(("b", 2)), partition_by=["key"])


def test_upsert_deletes_key_with_no_replacement_rows(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    for keys_df, df in (
        (pairs(("a", 0), ("b", 0)), pairs(("a", 1), ("b", 2))),
        (pairs(("a", 0)), pairs()),
    ):
        with store.commit() as txn:
            txn.upsert("keys", keys_df, ["key"])
            txn.upsert("table", df, ["key"], partition_by=["key"], keys_from="keys")
    assert_same_rows(store.read("table"), [("b", 2)])


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    timestamp = datetime(2024, 2, 29, 23, 59, 59, 999_999, tzinfo=UTC)
    texts = [None, "", " padded ", 'a,"b"\r\nc\\', "é 币", "#", "NaN", "x" * 100_000]
    numbers = [None, math.nan, 0.1 + 0.2, -1e-300, 1e300, 0.0, 5.0, 2.5]
    rows = [(text, number, timestamp) for text, number in zip(texts, numbers)]
    df = spark.createDataFrame(rows, "text string, number double, time timestamp")
    assert_same_rows(publish(df, tmp_path, "values", file_format), rows)


def test_append_csv_keeps_existing_rows_and_sorts_columns_by_default(tmp_path, pairs):
    for df in (pairs(("a", 1)), pairs(("b", 2))):
        files.append_csv(df.select("value", "key"), str(tmp_path))
    assert sorted(path.read_text() for path in tmp_path.glob("*.csv")) == [
        "key,value\na,1\n",
        "key,value\nb,2\n",
    ]


def test_csv_uses_multiline_mode_only_when_values_contain_line_breaks(
    spark, tmp_path, pairs
):
    store = Store(spark, tmp_path)
    for df, has_line_breaks in (
        (pairs(), False),
        (pairs(("a,b", 1)), False),
        (pairs(("a\nb", 2)), True),
    ):
        with store.commit() as txn:
            txn.append("table", df, "csv")
        assert store.datasets["table"].line_breaks == has_line_breaks
    assert_same_rows(store.read("table"), [("a,b", 1), ("a\nb", 2)])


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_session_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", **{session.CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    )
    first = session.scratch_path(cluster_session, "x")
    second = session.scratch_path(cluster_session, "x")
    assert first != second and first.startswith("hdfs:///shared/x-")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        session.scratch_path(make_stub_session("local[2]"), "x")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_CONF):
        session.scratch_path(make_stub_session("yarn"), "x")
