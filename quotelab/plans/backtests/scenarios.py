"""Scenario back-tests using per-symbol fitted fill models or alternative reward functions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.fills import TOUCH_FILL_PROBABILITY, ExponentialFill
from quotelab.functions.rewards import (
    AdaptiveReward,
    BaseReward,
    StepOutcome,
    ReplayReward,
)
from quotelab.operators import evaluation
from quotelab.operators.backtest import backtest
from quotelab.operators.feeds import with_defaults
from quotelab.operators.joins import lookup
from quotelab.operators.replay import quote_steps
from quotelab.plans.backtests.agents import ALL_AGENTS, build_agents
from quotelab.plans.backtests.episodes import read_episodes
from quotelab.plans.fills.calibration import calibrate_rows, learn_fill_model
from quotelab.session import materialize, scratch_path
from quotelab.settings import LOGGED, REALISTIC, MarketSettings
from quotelab.sources.store import Store, publish
from quotelab.sources.tables import read_table, table_paths

log = logging.getLogger(__name__)

# The dataset name for each type of fitted fill model, and the model parameter columns.
FITTED_MODEL_DATASETS = {"replay": "calibration", "orders": "fill_models"}
FILL_MODEL_PARAMETERS = ["alpha", "beta", "vol_penalty"]


@dataclass(frozen=True)
class RewardSettings:
    """Settings for each reward function, by name."""

    replay: ReplayReward = ReplayReward()
    base: BaseReward = BaseReward()
    adaptive: AdaptiveReward = replace(
        LOGGED.reward, fee_rate=0.0002, spread_weight=0.1
    )


def _read_fill_models(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, folder)
    model_dfs = [
        with_defaults(store.read(dataset), {"vol_penalty": F.lit(0.0)}).withColumn(
            "fill_model", F.lit(model_type)
        )
        for model_type, dataset in FITTED_MODEL_DATASETS.items()
        if dataset in store
    ]
    if not model_dfs:
        raise ValueError(f"{folder} holds no fitted fill models")
    return reduce(
        DataFrame.union,
        [
            models.select("symbol", "fill_model", *FILL_MODEL_PARAMETERS).dropna()
            for models in model_dfs
        ],
    )


def backtest_fitted_models(
    spark: SparkSession,
    ticks: str,
    models: str,
    output: str,
    checkpoints: str | None = None,
    agents: Sequence[str] = ALL_AGENTS,
    settings: MarketSettings = REALISTIC,
    seed: int = 42,
) -> DataFrame:
    """Back-test the agents under each symbol's stored fill models, and write `results` with the model parameters.

    `models` is the output directory of `calibrate_fill_model`, `learn_fill_model` or both. The models determine fills
    behind the best price, and all use the same random draws. Traded symbols that lack a model are listed in
    `missing_models`.
    """
    fitted_models = materialize(_read_fill_models(spark, models), "fill-models")
    episodes = materialize(read_episodes(spark, ticks, settings, seed), "episodes")
    settings = replace(
        settings,
        fill_model=ExponentialFill(
            at_touch=getattr(settings.fill_model, "at_touch", TOUCH_FILL_PROBABILITY)
        ),
    )
    agents_by_name = build_agents(spark, agents, settings, checkpoints)
    keys = ["symbol", "fill_model"]
    scenarios = lookup(episodes, fitted_models, ["symbol"], ["episode"])
    trace = backtest(
        scenarios,
        ["symbol"],
        agents_by_name,
        settings,
        evaluation.OUTCOME_INPUTS,
        seed,
        keys[1:],
        FILL_MODEL_PARAMETERS,
    )
    totals = evaluation.aggregate_totals(
        evaluation.episode_outcomes(trace, keys), *keys
    )
    expected_models = episodes.where("t = 1").select(
        "symbol", F.explode(F.lit(list(FITTED_MODEL_DATASETS))).alias("fill_model")
    )
    with Store(spark, output).commit() as txn:
        txn.replace(
            "results",
            totals.join(fitted_models, keys).select(
                *keys, "agent", *FILL_MODEL_PARAMETERS, *totals.columns[3:]
            ),
        )
        txn.replace(
            "missing_models",
            expected_models.distinct().join(fitted_models, keys, "left_anti"),
        )
    if missing_count := txn.read("missing_models").count():
        log.warning(
            "%d fill models of traded symbols are missing; they are listed in %s",
            missing_count,
            output,
        )
    return txn.read("results")


def break_down_rewards(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoints: str | None = None,
    agents: Sequence[str] = ALL_AGENTS,
    names: Sequence[str] = ("replay", "base", "adaptive"),
    rewards: RewardSettings = RewardSettings(),
    settings: MarketSettings = REALISTIC,
    seed: int = 42,
) -> DataFrame:
    """Back-test the agents once, and write a per-episode `breakdown` of each named reward function."""
    if unknown_names := set(names) - vars(rewards).keys():
        raise ValueError(
            f"unknown rewards {sorted(unknown_names)}; choose from {list(vars(rewards))}"
        )
    agents_by_name = build_agents(spark, agents, settings, checkpoints)
    trace = backtest(
        read_episodes(spark, ticks, settings, seed),
        ["symbol"],
        agents_by_name,
        settings,
        StepOutcome._fields,
        seed,
    )
    selected_rewards = {name: getattr(rewards, name) for name in names}
    return publish(
        evaluation.reward_breakdown(trace, ["symbol"], selected_rewards),
        output,
        "breakdown",
    )


def calibrated_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each symbol's two fill models, and return all agents' results under them."""
    ticks, orders, checkpoints = table_paths(
        data_dir, "quote_ticks", "order_events", "policy_checkpoints"
    )
    folder = scratch_path(spark, "calibrated-backtest")
    calibrate_rows(quote_steps(read_table(spark, data_dir, "quote_ticks")), folder)
    learn_fill_model(spark, orders, folder)
    return backtest_fitted_models(spark, ticks, folder, folder, checkpoints)


def backtest_reward_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the realistic back-test for all agents and return the per-episode components of all three rewards."""
    ticks, checkpoints = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    return break_down_rewards(
        spark, ticks, scratch_path(spark, "reward-breakdown"), checkpoints
    )
