"""Aggregate backtest traces into per-episode outcomes and compare agent performance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.rewards import StepOutcome, Reward, RewardTerms
from quotelab.functions.stats import RANK_DECIMALS, pooled_variance, share, sharpe
from quotelab.functions.variants import explode_variants

# The trace columns required by `episode_outcomes`.
OUTCOME_INPUTS = [
    "filled_bid",
    "filled_ask",
    "inventory",
    "pnl",
    "reward",
    "stopped",
    "inventory_fall",
    "pnl_fall",
]

# Mean PnLs within this tolerance count as a tie.
PNL_TIE_TOLERANCE = 1e-6


def episode_outcomes(trace: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per agent and traded episode. An episode's steps are co-located, so they aggregate locally."""
    return trace.groupBy("agent", *keys, "episode").agg(
        F.expr("count(*) AS episode_length"),
        F.expr("max_by(pnl, t) AS pnl"),
        F.expr("max_by(pnl, t) / count(*) AS episode_return"),
        F.expr("sum(reward) AS reward"),
        share("filled_bid OR filled_ask").alias("fill_rate"),
        F.expr("count_if(filled_bid) + count_if(filled_ask) AS total_trades"),
        F.expr("avg(inventory) AS mean_inventory"),
        F.expr("var_pop(inventory) AS inv_var"),
        F.expr("max(inventory_fall) AS inventory_drawdown"),
        F.expr("max(pnl_fall) AS max_dd"),
        F.expr("max(stopped) AS stopped"),
    )


def _is_best(
    metric: str,
    window: WindowSpec,
    agent_order: Sequence[str],
    tolerance: float = 10**-RANK_DECIMALS,
) -> Column:
    """Flag the agent with the highest value of `metric`. Ties go to the agent listed first in `agent_order`."""
    is_max = F.col(metric) >= F.max(metric).over(window) - tolerance
    tiebreak_rank = F.array_position(F.lit(list(agent_order)), F.col("agent"))
    return tiebreak_rank == F.min(F.when(is_max, tiebreak_rank)).over(window)


def compare_by_symbol(outcomes: DataFrame, agent_order: Sequence[str]) -> DataFrame:
    """Compute metrics per symbol and agent, and flag each symbol's most profitable agent."""
    metrics = outcomes.groupBy("symbol", "agent").agg(
        F.expr("count(*) AS episodes"),
        F.expr("sum(episode_length) AS total_steps"),
        F.expr("avg(pnl) AS mean_pnl"),
        sharpe("episode_return").alias("sharpe"),
        F.expr("avg(fill_rate) AS mean_fill_rate"),
        pooled_variance("episode_length", "mean_inventory", "inv_var").alias(
            "inventory_variance"
        ),
        F.expr("max(inventory_drawdown) AS inventory_drawdown"),
    )
    return metrics.withColumn(
        "is_best",
        _is_best(
            "mean_pnl", Window.partitionBy("symbol"), agent_order, PNL_TIE_TOLERANCE
        ),
    )


def compare_overall(outcomes: DataFrame, agent_order: Sequence[str]) -> DataFrame:
    """Compute metrics per agent over all episodes, and flag the best by PnL, Sharpe ratio and fill rate."""
    metrics = outcomes.groupBy("agent").agg(
        F.expr("count(*) AS episodes"),
        F.expr("sum(episode_length) AS total_steps"),
        F.expr("sum(pnl) AS total_pnl"),
        sharpe("episode_return").alias("sharpe"),
        F.expr("avg(fill_rate) AS mean_fill_rate"),
    )
    # An unpartitioned window is safe here because there is only one row per agent.
    window = Window.partitionBy()
    metric_by_flag = {
        "best_pnl": "total_pnl",
        "best_sharpe": "sharpe",
        "best_fill_rate": "mean_fill_rate",
    }
    return metrics.withColumns(
        {
            flag: _is_best(metric, window, agent_order)
            for flag, metric in metric_by_flag.items()
        }
    )


def network_metrics(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Compute network evaluation metrics per agent and key. `inv_var` is the variance of per-episode mean inventory."""
    return outcomes.groupBy("agent", *keys).agg(
        F.expr("count(*) AS episodes"),
        F.expr("avg(pnl) AS pnl"),
        sharpe("pnl").alias("sharpe"),
        F.expr("var_pop(mean_inventory) AS inv_var"),
        F.expr("avg(fill_rate) AS fill_rate"),
        F.expr("max(max_dd) AS max_dd"),
    )


def aggregate_totals(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate steps, fills, risk stops and PnL per key and agent."""
    return outcomes.groupBy(*keys, "agent").agg(
        F.expr("count(*) AS episodes"),
        F.expr("sum(episode_length) AS total_steps"),
        F.expr("sum(total_trades) AS fills"),
        F.expr("count_if(stopped) AS stopped_episodes"),
        F.expr("sum(pnl) AS total_pnl"),
        F.expr("min(pnl) AS worst_pnl"),
    )


def reward_breakdown(
    trace: DataFrame, keys: Sequence[str], rewards: Mapping[str, Reward]
) -> DataFrame:
    """Sum each reward term per episode and reward model. Rows are exploded by model only after aggregation."""
    step = StepOutcome(*map(F.col, StepOutcome._fields))
    sums = explode_variants(
        {
            "reward_model": name,
            **{
                term: F.sum(F.lit(value))
                for term, value in reward.terms(step)._asdict().items()
            },
        }
        for name, reward in rewards.items()
    )
    episode_key = [*keys, "agent", "episode"]
    episodes = trace.groupBy(*episode_key).agg(
        F.expr("count(*) AS steps"), F.expr("max_by(pnl, t) AS episode_pnl"), sums
    )
    total_expr = "episode_pnl + spread_bonus - inventory_penalty - risk_penalty - fees AS total_reward"
    return episodes.selectExpr(
        *episode_key,
        "reward_model",
        "steps",
        "episode_pnl",
        *RewardTerms._fields,
        total_expr
    )
