"""Tests for named feeds and bucketed bars, including partition pruning on reads."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotelab.plans.backtests.traces import backtest_baselines
from quotelab.plans.market import serving
from quotelab.plans.statements import load_statement
from quotelab.settings import MarketSettings
from quotelab.sources.shelf import FeedCatalog
from quotelab.sources.tables import read_ticks, table_paths
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.odd_tables import MIDNIGHT, MIDNIGHT_US

DAY = MIDNIGHT.date()
SYMBOLS = ["A", "007", "", "é/币 =%+"]


@pytest.fixture
def own_feed(spark):
    """Return synthetic ticks for four symbols, each with 30 ticks on either side of midnight."""
    ticks = spark.range(-30, 30).withColumn("symbol", F.explode(F.lit(SYMBOLS)))
    price_exprs = "9 + sin(id) AS midprice", "1 AS spread"
    return ticks.selectExpr(
        "symbol", f"timestamp_micros({MIDNIGHT_US} + id) AS ts", *price_exprs
    )


def test_read_feed_prunes_symbol_and_date_partitions(spark, own_feed, tmp_path):
    catalog = FeedCatalog(spark, tmp_path)
    catalog.add("own", own_feed)
    expected = to_tuples(
        catalog.read("own").where(
            F.col("symbol").isin(SYMBOLS[1:]) & (F.col("ts") >= MIDNIGHT)
        )
    )
    pruned_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if f"={DAY}/" not in str(path) or "=A/" in str(path)
    ]
    for path in pruned_files:
        path.write_bytes(b"made unreadable for this test")
    assert len(pruned_files) == 5 and sorted(row[4] for row in expected) == sorted(
        [*range(30)] * 3
    )
    assert_same_rows(
        serving.read_feed(spark, str(tmp_path), "own", SYMBOLS[1:], [DAY]), expected
    )
    assert (
        read_ticks(spark, f"{tmp_path}#own?symbol=007&symbol=&day={DAY}").count() == 60
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        catalog.read("own").collect()


def test_catalog_adds_new_sessions_and_rejects_invalid_input(spark, own_feed, tmp_path):
    catalog = FeedCatalog(spark, tmp_path)
    catalog.add("empty", own_feed.limit(0))
    for batch_df in (own_feed.where(F.col("ts") < MIDNIGHT), own_feed):
        catalog.add("own", batch_df)
    assert catalog.names() == ["empty", "own"] and catalog.read("empty").isEmpty()
    assert_same_rows(
        catalog.read("own").groupBy("exchange", "bid_size", "num_trades").count(),
        [("", 100.0, 0, 240)],
    )
    with pytest.raises(ValueError, match="choose from"):
        catalog.read("other")
    with pytest.raises(ValueError, match="letters"):
        catalog.add("../own", own_feed)
    with pytest.raises(ValueError, match="spread"):
        catalog.add("bare", own_feed.drop("spread"))


def test_file_listing_uses_one_task_per_core_for_many_symbols(
    spark, own_feed, tmp_path
):
    catalog = FeedCatalog(spark, tmp_path)
    sc = spark.sparkContext
    catalog.add(
        "own",
        own_feed.limit(1).withColumn(
            "symbol", F.explode(F.lit([f"S{i}" for i in range(40)]))
        ),
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        ticks = catalog.read("own")
        tracker = sc.statusTracker()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert ticks.count() == 40
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [
        sc.defaultParallelism
    ]


def test_backtest_accepts_named_feed(spark, own_feed, tmp_path):
    own_feed.write.parquet(parquet_path := str(tmp_path / "plain"))
    serving.add_feed(spark, str(tmp_path / "shelf"), "own", parquet_path)
    by_path, by_name = (
        backtest_baselines(
            spark,
            source,
            str(tmp_path / "out"),
            settings=MarketSettings(episode_length=20, warmup=5),
        )
        for source in (parquet_path, f"{tmp_path}/shelf#own")
    )
    assert by_name.count() == 3 * 4 * 52
    assert_same_rows(by_name, by_path)


def test_bucketed_join_avoids_shuffle_after_catalog_reset(
    spark, odd_dir, tmp_path, capsys
):
    input_paths = table_paths(odd_dir, "trade_prints", "book_snapshots")
    serving.store_bucketed_bars(spark, *input_paths, str(tmp_path), buckets=3)
    for table in spark.catalog.listTables(pattern="*_bars_*"):
        spark.sql(f"DROP TABLE {table.name}")
    joined_df = serving.join_bucketed_bars(spark, str(tmp_path))
    assert_matches_sql(joined_df, load_statement("bucketed_bar_join"), odd_dir)
    joined_df.explain()
    assert (
        "Exchange" not in (plan := capsys.readouterr().out) and "SortMergeJoin" in plan
    )
    assert (
        joined_df.where("symbol = 'HOT'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 3
    )

    expected = to_tuples(joined_df.where(F.col("ts") >= MIDNIGHT))
    for path in tmp_path.rglob(f"session_date={DAY - timedelta(days=1)}/*.parquet"):
        path.write_bytes(b"made unreadable for this test")
    assert_same_rows(
        serving.join_bucketed_bars(spark, str(tmp_path), DAY, DAY), expected
    )
