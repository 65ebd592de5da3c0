"""Unit tests for individual formulas using hand-picked inputs."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab import settings
from quotelab.functions import clock, ladders, strategies
from quotelab.functions.draws import RandomGenerator, PortableRandomGenerator
from quotelab.functions.fills import STANDARD_MODELS
from quotelab.functions.quotes import State
from quotelab.functions.rewards import AdaptiveReward, BaseReward, RiskLimits
from quotelab.functions.values import format_two_decimals
from quotelab.operators.replay import round_to_tick
from tests.step_by_step import draw

# The malformed book levels are synthetic test data.
BOOK_LEVEL_CASES = [
    ("[[1.5,2],[1.4,3]]", [1.5, 2.0], 2),
    (" [\n[ -1e2 ,\t2.5E-1 , 7 ] ]\r\n", [-100.0, 0.25, 7.0], 1),
    ("[[1],[2,3]]", None, 2),
    ("[[],[2,3]]", None, 2),
    ("[]", None, 0),
    (json.dumps([[1, 2]] * 100_000), [1.0, 2.0], 100_000),
    *[
        (text, None, None)
        for text in (
            None,
            "",
            "null",
            "[1,2]",
            "[[1,2],null]",
            "[[1,null]]",
            '[["1","2"]]',
            "[[NaN,1]]",
            "[[01,2]]",
        )
        + (
            "[[1,2],]",
            "[[1,2]",
            "[[1,2]]]",
            "[[1,2]] x",
            "[[[1,2]]]",
            "[[1.,2]]",
            "[[1 2]]",
            "[[+1,2]]",
        )
    ],
]


def test_book_levels_parse_only_from_2d_numeric_json_arrays(spark):
    bids_df = spark.createDataFrame(
        [(text,) for text, _, _ in BOOK_LEVEL_CASES], "bids string"
    )
    actual = bids_df.select(
        ladders.best_level("bids"), ladders.level_count("bids")
    ).collect()
    assert [tuple(row) for row in actual] == [
        (level, count) for _, level, count in BOOK_LEVEL_CASES
    ]


def test_bins_start_at_midnight_even_if_they_do_not_divide_the_day(spark):
    timestamps = [clock.DAY + second * clock.SECOND for second in (5, 13, 14, 25)] + [
        -1
    ]
    df = spark.createDataFrame([(ts_us,) for ts_us in timestamps], "us long")
    bin_starts = df.select(
        clock.bin_start(F.col("us"), 7 * clock.SECOND) / clock.SECOND
    ).collect()
    assert [row[0] for row in bin_starts] == [86_400, 86_407, 86_414, 86_421, -6]


def test_prices_round_half_to_even(spark):
    prices_df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "price double")
    assert [
        row[0] for row in prices_df.select(round_to_tick("price", 1.0)).collect()
    ] == [0, 2, 2]


def test_format_two_decimals_matches_python(spark):
    numbers_df = spark.range(-3000, 3000).selectExpr("id / 1000 AS x")
    assert all(
        text == f"{x:.2f}"
        for x, text in numbers_df.select("x", format_two_decimals("x")).collect()
    )


def test_portable_generator_derives_values_from_md5_of_key(spark):
    df = spark.createDataFrame([("é", 3)], "symbol string, t int")
    assert df.select(PortableRandomGenerator(42, "symbol", "t").unit("bid")).first()[
        0
    ] == draw("é", 3, "bid")


@pytest.mark.parametrize("mean", [0.0, 0.02, 3.0, 900.0])
def test_poisson_samples_match_inverse_cdf(spark, mean):
    rng = RandomGenerator(1, "id")
    samples_df = spark.range(1500).select(
        rng.unit("n"), rng.poisson("n", F.lit(mean)), rng.poisson("n", mean)
    )
    uniforms, counts, scalar_mean_counts = zip(*samples_df.collect())
    assert scalar_mean_counts == counts
    pmf = (
        [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(1500)]
        if mean
        else [1.0]
    )
    assert (
        list(counts) == np.searchsorted(np.cumsum(pmf), uniforms, side="right").tolist()
    )


@pytest.mark.parametrize(
    "strategy",
    [
        strategies.FixedSpread(),
        strategies.InventorySkew(),
        strategies.AvellanedaStoikov(include_mid=True),
    ],
)
def test_strategies_match_between_spark_and_numpy(spark, strategy):
    states_df = spark.range(-110, 111).selectExpr(
        "50D mid", "abs(id) / 50 spread", "double(id) inventory", "0.7D elapsed"
    )
    spark_quotes = states_df.select(
        *strategy(State(*map(F.col, states_df.columns)))
    ).collect()
    with np.errstate(divide="ignore"):
        numpy_quotes = strategy(State(*np.array(states_df.collect()).T))
    assert np.array_equal(np.array(spark_quotes).T, numpy_quotes)


@pytest.mark.parametrize("name", STANDARD_MODELS)
def test_fill_probability_decreases_with_distance(name):
    probabilities = STANDARD_MODELS[name](np.arange(0, 12, 0.5), 0.3)
    assert (
        1 >= probabilities[0] > probabilities[-1] >= 0
        and (np.diff(probabilities) <= 0).all()
    )


def test_reward_components():
    base = BaseReward(lambda_inv=0.01)
    assert base.inventory_penalty(10) == base.inventory_penalty(-10) == 1
    assert base.capped_penalty(np.array([0, 300, 301])).tolist() == [0, 900, 100]
    assert base.risk_penalty(
        np.array([300, -301, 0]), np.array([-300, -301, -1001])
    ).tolist() == [0, 600, 1500]
    penalty = 0.01 * (1 + 0.3 * 2) * 40**2 + 3 * 0.01 * 10**2 + 0.5 * 0.01 * 10
    assert AdaptiveReward(0.01, 30)(5.0, -40.0, 0.0, 2.0) == pytest.approx(5 - penalty)


def test_risk_limits_are_breached_only_when_exceeded():
    limits = RiskLimits(max_inventory=10, max_loss=5, max_gain=7)
    inventory = np.array([10, -11, 0, 0])
    pnl = np.array([-5, -9, -6, 8])
    assert limits.breached(inventory, pnl).tolist() == [False, True, True, True]
    assert limits.reason(inventory, pnl)[1:].tolist() == ["inventory", "loss", "gain"]


def test_later_settings_files_replace_whole_sections(tmp_path):
    (tmp_path / "a.json").write_text(
        '{"preset": "harsh", "latency": 5, "limits": {"max_loss": 1}}'
    )
    (tmp_path / "b.json").write_text('{"limits": {"max_inventory": 2}}')
    loaded = settings.load(settings.REPLAY, tmp_path / "a.json", tmp_path / "b.json")
    assert (loaded.latency, loaded.slippage, loaded.limits) == (
        5,
        0.3,
        RiskLimits(2, 300),
    )
    with pytest.raises(ValueError, match="latancy"):
        settings.apply_overrides(loaded, {"latancy": 1})


@pytest.mark.parametrize("preset", settings.PRESETS)
def test_settings_round_trip_through_json(tmp_path, preset):
    (tmp_path / "snapshot.json").write_text(
        settings.settings_to_json(settings.PRESETS[preset])
    )
    assert (
        settings.load(settings.SESSIONS, tmp_path / "snapshot.json")
        == settings.PRESETS[preset]
    )
