"""Tests that sliced series match a per-key window without shuffling all of a key's rows to one task."""

import itertools
import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelab.functions.stats import rolling_window
from quotelab.functions.volatility import with_z_score, z_scores
from quotelab.operators import joins, series
from quotelab.operators.series import (
    SLICE,
    SLICE_ROWS_CONF,
    Series,
    latest,
    running_max,
    running_sum,
    upcoming,
)
from quotelab.session import SHUFFLE_PARTITIONS_CONF, configured
from tests.comparison import assert_same_rows

POINTS = Series(["key"], ["time", "id"], slice_width=10)


@pytest.fixture(scope="module")
def points(spark):
    """Return a DataFrame with dense, sparse, single-row and null-valued series, including tied and negative times."""
    rng = random.Random(0)
    keys = ["dense"] * 500 + ["sparse"] * 40 + ["single"] + ["blank"] * 5
    rows = [
        (
            key,
            rng.randint(-200, 200),
            i,
            None if key == "blank" or rng.random() < 0.6 else rng.randint(-9, 9),
        )
        for i, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, time long, id long, value long")


@pytest.fixture(autouse=True)
def tiny_slices(spark):
    with configured(spark, SLICE_ROWS_CONF, 1):
        yield


@pytest.mark.parametrize("by_quantiles", [False, True])
@pytest.mark.parametrize("in_place", [False, True])
def test_running_aggregates_match_per_key_window(points, in_place, by_quantiles):
    series_spec = POINTS.fitted(points) if by_quantiles else POINTS
    actual_df = series_spec.number(
        series_spec.partitioned(points) if in_place else points,
        total=running_sum("value"),
        peak_before=running_max("value", own_row=False),
        last=latest("value"),
        next=upcoming("value", own_row=False),
    )
    over = "OVER (PARTITION BY key ORDER BY time, id"
    expected_df = points.selectExpr(
        "*",
        f"row_number() {over}) - 1",
        f"sum(value) {over})",
        f"max(value) {over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"last(value, true) {over})",
        f"first(value, true) {over} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("lookback", [1, 7])
def test_rolling_frames_span_block_boundaries(points, monkeypatch, lookback):
    def add_recent_ids(df, window):
        return df.withColumn(
            "recent", F.collect_list("id").over(rolling_window(window, lookback + 1))
        )

    monkeypatch.setattr(series, "BLOCK_ROWS", 16)
    expected_df = add_recent_ids(
        points, Window.partitionBy("key").orderBy("time", "id")
    )
    assert_same_rows(
        POINTS.rolling(points, lookback, add_recent_ids).drop("position"), expected_df
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", "id AS time", "xxhash64(id) AS id"
    )
    numbered_df = Series(["key"], ["time", "id"], slice_width=100).number(df)
    partition_fractions = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("position") / 200_000)
        .collect()
    )
    assert max(fraction for _, fraction in partition_fractions) < 0.35


def test_slice_sizes_are_near_target_for_sparse_bursty_and_tied_timestamps(spark):
    exprs = {
        "sparse": "id * 3600000000",
        "bursty": "id + id div 9000 * 86400000000",
        "instant": "0L",
        "small": "id",
    }
    df = spark.range(30_000).select("id", F.explode(F.lit(list(exprs))).alias("key"))
    time_us = F.coalesce(
        *[F.when(F.col("key") == key, F.expr(expr)) for key, expr in exprs.items()]
    )
    df = df.withColumn("time", F.timestamp_micros(time_us)).where(
        "key != 'small' OR id < 500"
    )
    dupes_df = df.where("id = 7 AND key = 'small'").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(40_000)))
    )
    with configured(spark, SLICE_ROWS_CONF, 3000), configured(
        spark, SHUFFLE_PARTITIONS_CONF, 16
    ):
        series_spec = Series(["key"], ["time", "id"]).fitted(
            df.union(dupes_df.drop("copy"))
        )
    slice_sizes = sorted(series_spec.sliced(df).groupBy("key", SLICE).count().collect())
    for key in ("sparse", "bursty", "instant"):
        *full_sizes, last_size = (
            size for row_key, _, size in slice_sizes if row_key == key
        )
        assert (
            len(full_sizes) >= 7
            and all(1800 < size < 4200 for size in full_sizes)
            and last_size < 4200
        )
    assert [size for key, _, size in slice_sizes if key == "small"] == [500]


def test_interval_join_matches_brute_force_without_nested_loop_join(
    spark, points, monkeypatch, capsys
):
    rng = random.Random(1)
    starts = [rng.randint(-300, 200) for _ in range(60)]
    intervals = [
        (rng.choice(("dense", "sparse")), start, start + int(2 ** rng.uniform(-1, 10)))
        for start in starts
    ]
    intervals += [("single", -(2**61), 2**61), ("dense", 9, 3)]
    pairs = itertools.product(points.collect(), intervals)
    expected = [
        (row.id, low, high)
        for row, (key, low, high) in pairs
        if key == row.key and low < row.time < high
    ]
    for threshold in (joins.BROADCAST_BYTES, 1):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        intervals_df = spark.createDataFrame(
            intervals, "key string, low long, high long"
        )
        joined_df = joins.interval_join(
            points, intervals_df, ["key"], "time", "low", "high"
        )
        assert_same_rows(joined_df.select("id", "low", "high"), expected)
        joined_df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


def test_asof_join_matches_previous_and_next_events(points):
    events_df = points.where("value IS NOT NULL")
    left_df = points.where("value IS NULL").drop("value")
    joined_df = joins.asof_join(
        left_df, events_df, ["key"], "time", "id", before="before", after="after"
    )
    sorted_events = sorted(
        (event.key, event.time, event.id) for event in events_df.collect()
    )
    expected = [
        (
            row.id,
            next(
                (
                    i
                    for key, time, i in reversed(sorted_events)
                    if key == row.key and time <= row.time
                ),
                None,
            ),
            next(
                (
                    i
                    for key, time, i in sorted_events
                    if key == row.key and time > row.time
                ),
                None,
            ),
        )
        for row in left_df.collect()
    ]
    assert_same_rows(
        joined_df.select("id", "before.id", "after.id").collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_salts_a_table_too_large_to_broadcast(
    spark, points, monkeypatch, capsys, how
):
    lookup_df = spark.createDataFrame(
        [("dense", 1), ("dense", 2), ("single", 3), ("other", 4)],
        "key string, label int",
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    joined_df = joins.lookup(points, lookup_df, ["key"], ["id"], how)
    joined_df.explain()
    assert re.search(r"SortMergeJoin \[key#\d+, _salt", capsys.readouterr().out)
    assert_same_rows(joined_df, points.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit", [1, joins.BROADCAST_BYTES])
def test_lookup_evaluates_table_once_and_avoids_hot_key_skew(spark, monkeypatch, limit):
    call_count = spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda key: call_count.add(1) or key, "long")
    lookup_df = spark.createDataFrame(
        [(key,) for key in range(50)], "key long"
    ).withColumn("label", count_udf("key"))
    skewed_df = spark.range(0, 20_000, 1, 40).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key"
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with configured(spark, SHUFFLE_PARTITIONS_CONF, 40), configured(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = joins.lookup(skewed_df, lookup_df, ["key"], ["id"])
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("label"))
            .collect()
        ]
    assert call_count.value == 50 and sum(sizes) == 20_000 and max(sizes) < 3000


def test_z_score_returns_to_exactly_zero_after_outlier_leaves_window(spark):
    values = [0.1] * 15 + [1e9] + [0.1] * 120 + [0.3, 0.1]
    df = spark.createDataFrame(list(enumerate(values)), "t int, vol double")
    scores = [
        row.vol_z
        for row in with_z_score(df, "vol", Window.orderBy("t")).orderBy("t").collect()
    ]
    assert scores[:15] == [0] * 15 and scores[114] < 0 and scores[115:136] == [0] * 21
    last_window = values[-100:]
    assert scores[-1] == pytest.approx(
        (0.1 - statistics.fmean(last_window)) / (statistics.pstdev(last_window) + 1e-8)
    )


def test_spark_and_numpy_z_scores_match(spark):
    values = np.concatenate(
        [np.zeros(14), np.random.default_rng(0).random(200), np.full(110, 0.3)]
    )
    df = spark.createDataFrame(list(enumerate(values.tolist())), "t int, vol double")
    scored_df = with_z_score(df, "vol", Window.orderBy("t")).select("t", "vol_z")
    assert_same_rows(scored_df, enumerate(z_scores(values)), tolerance=1e-5)
