"""Rescore logged steps with alternative reward functions, without rerunning the agents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.rewards import AdaptiveReward, BaseReward
from quotelab.functions.stats import diff_from_previous, sharpe, expanding_window
from quotelab.functions.variants import parameter_grid, explode_variants
from quotelab.functions.volatility import Z_WINDOW, with_z_score
from quotelab.operators.experiments import SWEEP_LIMITS, SWEEP_PENALTIES
from quotelab.operators.joins import lookup
from quotelab.operators.runs import (
    EPISODE_KEY,
    RUN_STEPS,
    STEP_KEY,
    TRADED_QTY,
    with_run_columns,
    episode_window,
)


def base_rewards(steps: DataFrame, reward: BaseReward = BaseReward()) -> DataFrame:
    """Compute the base reward and its components for each step."""
    window = episode_window()
    inventory = F.col("inventory")
    components = steps.withColumns(
        {
            "pnl_change": diff_from_previous("cum_pnl", window),
            "fee": reward.fee_rate
            * F.expr(f"if({TRADED_QTY} > 0, mid * {TRADED_QTY}, 0D)"),
            "risk_penalty": reward.risk_penalty(inventory, F.col("cum_pnl")),
        }
    )
    return components.select(
        *STEP_KEY,
        "pnl_change",
        "fee",
        F.sum("fee").over(expanding_window(window)).alias("fees_so_far"),
        "risk_penalty",
        (
            F.expr("pnl_change - fee - risk_penalty")
            - reward.inventory_penalty(inventory)
        ).alias("base_reward"),
        reward.capped_penalty(inventory).alias("capped_penalty"),
    )


def _with_reward_inputs(steps: DataFrame) -> DataFrame:
    """Add `pnl_change`, which resets at each episode, and `vol_z`, whose window crosses episode boundaries."""

    def add_inputs(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_same_episode = F.lag("episode").over(window) == F.col("episode")
        pnl_change = F.when(
            is_same_episode, diff_from_previous("cum_pnl", window)
        ).otherwise(F.col("cum_pnl"))
        return with_z_score(df.withColumn("pnl_change", pnl_change), "vol", window)

    return RUN_STEPS.fitted(steps).rolling(
        steps.select(*STEP_KEY, "vol", "inventory", "cum_pnl"), Z_WINDOW - 1, add_inputs
    )


def adaptive_rewards(
    steps: DataFrame, runs: DataFrame, default: AdaptiveReward = AdaptiveReward()
) -> DataFrame:
    """Compute each step's adaptive reward using its run's penalty and soft limit, falling back to `default`."""
    param_names = ["lambda_inv", "soft_limit"]
    reward_inputs = lookup(
        _with_reward_inputs(steps),
        runs.select("run_id", *param_names),
        ["run_id"],
        ["episode"],
        "left",
    )
    reward = replace(
        default,
        **{
            name: F.coalesce(name, F.lit(getattr(default, name)))
            for name in param_names
        },
    )
    inventory = F.col("inventory")
    return reward_inputs.select(
        *STEP_KEY,
        "pnl_change",
        "vol_z",
        reward.inventory_penalty(inventory, F.col("vol_z")).alias("inventory_penalty"),
        reward.risk_penalty(inventory, F.col("cum_pnl")).alias("risk_penalty"),
    ).withColumn(
        "adaptive_reward", F.expr("pnl_change - inventory_penalty - risk_penalty")
    )


def sweep_adaptive_rewards(
    steps: DataFrame,
    runs: DataFrame,
    penalties: Sequence[float] = SWEEP_PENALTIES,
    limits: Sequence[int] = SWEEP_LIMITS,
) -> DataFrame:
    """Score each agent's episodes over a parameter grid of penalties and soft limits.

    All combinations are aggregated in one pass over the steps; only the episode totals are exploded by the grid.
    """
    grid = parameter_grid(lambda_inv=penalties, soft_limit=limits)
    input_columns = [
        F.col(name) for name in ("pnl_change", "inventory", "cum_pnl", "vol_z")
    ]
    totals = explode_variants(
        {
            **params,
            "score": F.sum(AdaptiveReward(**params)(*input_columns)),
            "steps_over": F.expr(f"count_if(abs(inventory) > {params['soft_limit']})"),
        }
        for params in grid
    )
    episodes = (
        _with_reward_inputs(steps)
        .groupBy(*EPISODE_KEY)
        .agg(F.count("*").alias("steps"), totals)
    )
    return (
        with_run_columns(episodes, runs, "agent")
        .groupBy("agent", "lambda_inv", "soft_limit")
        .agg(
            F.expr("count(*) AS episodes"),
            F.expr("avg(score) AS mean_reward"),
            F.expr("stddev_pop(score) AS std_reward"),
            sharpe("score").alias("sharpe"),
            F.expr("sum(steps_over) / sum(steps) AS over_limit_share"),
        )
    )
