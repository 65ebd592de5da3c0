"""Performance reports over logged steps: per episode, per run and per agent."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.stats import (
    RANK_DECIMALS,
    drawdown,
    pooled_variance,
    share,
    sharpe,
    sum_or_zero,
    weighted_mean,
)
from quotelab.operators.joins import lookup
from quotelab.operators.risk import max_run_drawdown
from quotelab.operators.runs import (
    IS_EPISODE_END,
    EPISODE_KEY,
    HAS_FILL,
    STEP_KEY,
    TRADED_QTY,
    select_run_columns,
    with_run_columns,
    episode_window,
)
from quotelab.session import materialize

BASELINES = ("AS", "FIXED", "INV", "RANDOM")


@dataclass(frozen=True)
class Targets:
    """Acceptance thresholds for a trained policy: share of baseline PnL, Sharpe ratio and inventory variance."""

    baseline_pnl: float = 1407.43
    pnl_share: float = 0.9
    min_sharpe: float = 2.0
    max_inv_var: float = 6000.0

    def met(self) -> Column:
        return (
            (F.col("pnl") >= self.pnl_share * self.baseline_pnl)
            & (F.col("sharpe") >= self.min_sharpe)
            & (F.col("inv_var") <= self.max_inv_var)
        )


def episode_results(steps: DataFrame) -> DataFrame:
    """Aggregate steps to one row per episode, including unfinished episodes.

    The drawdown columns require a sort, which is skipped if the caller does not use them.
    """
    window = episode_window()
    end_reason_index = (
        "CASE WHEN is_terminated THEN 2 WHEN is_truncated THEN 1 ELSE 0 END"
    )
    return (
        steps.withColumns(
            {
                "pnl_fall": drawdown("cum_pnl", window),
                "stock_fall": drawdown("inventory", window),
            }
        )
        .groupBy(*EPISODE_KEY)
        .agg(
            F.expr("count(*) AS episode_length"),
            F.expr("max_by(cum_pnl, t) AS episode_pnl"),
            F.expr("max_by(cum_pnl, t) / count(*) AS episode_return"),
            share(HAS_FILL).alias("fill_rate"),
            F.expr("sum(reward) AS total_reward"),
            F.expr("max(pnl_fall) AS pnl_drawdown"),
            F.expr("max(stock_fall) AS inventory_drawdown"),
            F.expr(
                f"array('unfinished', 'time_limit', 'risk_stop')[max_by({end_reason_index}, t)] AS ended_by"
            ),
            F.expr("avg(inventory) AS inventory_mean"),
            F.expr("var_pop(inventory) AS inventory_var"),
            F.expr("max(abs(inventory)) AS inventory_peak"),
        )
    )


def leaderboard(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank agents by mean episode PnL and report their return, fill, drawdown and inventory metrics."""
    variance = pooled_variance("episode_length", "inventory_mean", "inventory_var")
    agent_metrics = (
        with_run_columns(episode_results(steps), runs, "agent")
        .groupBy("agent")
        .agg(
            F.expr("count(*) AS episodes"),
            F.expr("sum(episode_length) AS total_steps"),
            F.expr("avg(episode_length) AS mean_length"),
            F.expr("sum(episode_pnl) AS total_pnl"),
            F.expr("avg(episode_pnl) AS mean_pnl"),
            F.expr("stddev_pop(episode_pnl) AS std_pnl"),
            F.expr("min(episode_pnl) AS min_pnl"),
            F.expr("max(episode_pnl) AS max_pnl"),
            F.expr("avg(episode_return) AS mean_return"),
            F.expr("stddev_pop(episode_return) AS std_return"),
            sharpe("episode_return").alias("sharpe"),
            F.expr("avg(fill_rate) AS mean_fill_rate"),
            F.expr("stddev_pop(fill_rate) AS std_fill_rate"),
            F.expr("avg(inventory_drawdown) AS mean_drawdown"),
            F.expr("max(inventory_drawdown) AS max_drawdown"),
            weighted_mean("inventory_mean", "episode_length").alias("mean_inventory"),
            F.sqrt(variance).alias("std_inventory"),
            variance.alias("inventory_variance"),
            F.expr("max(inventory_peak) AS max_abs_inventory"),
        )
    )
    # The unpartitioned window is safe because there is only one row per agent type.
    rank_expr = f"row_number() OVER (ORDER BY round(mean_pnl, {RANK_DECIMALS}) DESC, agent) AS place"
    return agent_metrics.selectExpr("agent", rank_expr, "* EXCEPT (agent)")


def run_metrics(steps: DataFrame) -> DataFrame:
    """Compute summary backtest metrics for each run.

    PnL is averaged over finished episodes, falling back to the last cumulative PnL if none finished.
    """
    metrics = (
        steps.withColumn("result", F.expr(f"if({IS_EPISODE_END}, cum_pnl, NULL)"))
        .groupBy("run_id")
        .agg(
            F.expr("coalesce(avg(result), max_by(cum_pnl, struct(episode, t))) AS pnl"),
            F.expr("coalesce(stddev_pop(result), 0) AS pnl_std"),
            sharpe("result").alias("sharpe"),
            share(HAS_FILL).alias("fill_rate"),
            F.expr("var_pop(inventory) AS inv_var"),
            F.expr(f"count_if({HAS_FILL}) AS total_fills"),
            F.expr("count(*) AS total_orders"),
        )
    )
    return metrics.join(max_run_drawdown(steps), "run_id").selectExpr(
        "* EXCEPT (total_fills, total_orders)", "total_fills", "total_orders"
    )


def target_check(
    steps: DataFrame, runs: DataFrame, targets: Targets = Targets()
) -> DataFrame:
    """Compute each run's metrics over all its episodes and flag whether they meet the targets."""
    metrics = (
        episode_results(steps)
        .groupBy("run_id")
        .agg(
            F.expr("avg(episode_pnl) AS pnl"),
            sharpe("episode_pnl").alias("sharpe"),
            F.expr("var_pop(inventory_mean) AS inv_var"),
            F.expr("avg(fill_rate) AS fill_rate"),
            F.expr("avg(total_reward) AS mean_reward"),
            F.expr("stddev_pop(total_reward) AS std_reward"),
            F.expr("avg(inventory_mean) AS mean_inventory"),
        )
    )
    run_columns = ["run_id", "lambda_inv", "soft_limit", "trial"]
    meets_targets = targets.met().alias("meets_targets")
    return metrics.join(runs.select(*run_columns), "run_id", "left").select(
        *run_columns,
        "pnl",
        "sharpe",
        "inv_var",
        "fill_rate",
        meets_targets,
        "mean_reward",
        "std_reward",
        "mean_inventory",
    )


def trace_summary(steps: DataFrame) -> DataFrame:
    """Summarise each run's final PnL, inventory, fills and rewards."""
    return steps.groupBy("run_id").agg(
        F.expr("count(*) AS steps"),
        F.expr("max(struct(episode, t, cum_pnl, inventory)).cum_pnl AS final_pnl"),
        F.expr(
            "max(struct(episode, t, cum_pnl, inventory)).inventory AS final_inventory"
        ),
        F.expr("min(inventory) AS min_inventory"),
        F.expr("max(inventory) AS max_inventory"),
        F.expr("stddev_samp(inventory) AS std_inventory"),
        F.expr("sum(filled_bid) AS bid_fills"),
        F.expr("sum(filled_ask) AS ask_fills"),
        F.expr("avg(filled_bid + filled_ask) AS fill_rate"),
        F.expr("avg(reward) AS mean_reward"),
        F.expr("stddev_samp(reward) AS std_reward"),
    )


def fee_ledger(steps: DataFrame, fee_rate: float = 0.0002) -> DataFrame:
    """Compute each episode's trade totals, fees, captured spread and PnL net of fees."""
    traded_qty = f"if({TRADED_QTY} > 0, {TRADED_QTY}, NULL)"
    spread_captured = sum_or_zero(
        "filled_bid * fill_qty * (mid - exec_bid)"
    ) + sum_or_zero("filled_ask * fill_qty * (exec_ask - mid)")
    return (
        steps.groupBy(*EPISODE_KEY)
        .agg(
            F.expr(f"count({traded_qty}) AS trade_steps"),
            sum_or_zero(traded_qty).alias("traded_qty"),
            F.expr("max_by(cum_pnl, t) AS episode_pnl"),
            (fee_rate * sum_or_zero(f"{traded_qty} * mid")).alias("fees"),
            spread_captured.alias("spread_captured"),
        )
        .withColumn("net_pnl", F.expr("episode_pnl - fees"))
    )


def equity_curves(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Average PnL and inventory per agent, seed and step, over the episodes that reached that step."""
    return (
        steps.groupBy("run_id", "t")
        .agg(
            F.expr("count(*) AS episodes"),
            F.expr("avg(cum_pnl) AS pnl"),
            F.expr("avg(inventory) AS inventory"),
        )
        .join(select_run_columns(runs, "agent", "trial"), "run_id")
        .groupBy("agent", "trial", "t")
        .agg(
            F.sum("episodes").alias("episodes"),
            weighted_mean("pnl", "episodes").alias("mean_pnl"),
            weighted_mean("inventory", "episodes").alias("mean_inventory"),
        )
    )


def episode_curves(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each step to the mean PnL for its agent, seed and time step, with the difference as `lead`."""
    agent_steps = with_run_columns(
        steps.select(*STEP_KEY, "cum_pnl", "inventory"), runs, "agent", "trial"
    )
    mean_curves = equity_curves(steps, runs).select("agent", "trial", "t", "mean_pnl")
    return lookup(
        agent_steps, mean_curves, ["agent", "trial", "t"], EPISODE_KEY
    ).selectExpr(
        "agent",
        "trial",
        *STEP_KEY,
        "cum_pnl",
        "inventory",
        "mean_pnl",
        "cum_pnl - mean_pnl AS lead",
    )


def compare_agents(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Pivot each experiment's steps by agent and compute PPO's PnL lead over the best baseline.

    If an agent was run more than once, only its latest run with logged steps is used.
    """
    agents = ("PPO", *BASELINES)
    latest_runs = (
        runs.withColumn("agent", F.upper("agent"))
        .where(F.col("agent").isin(*agents))
        .join(steps.select("run_id").distinct(), "run_id", "left_semi")
        .groupBy("experiment_id", "trial", "agent")
        .agg(F.expr("max(struct(started_at, run_id)).run_id AS run_id"))
    )

    def pivot_column(agent: str, column: str, suffix: str) -> Column:
        return F.expr(
            f"max(if(agent = '{agent}', {column}, NULL)) AS {agent.lower()}_{suffix}"
        )

    best_baseline = F.greatest(*[f"{agent.lower()}_pnl" for agent in BASELINES])
    return (
        lookup(
            steps,
            materialize(latest_runs, "compared-runs"),
            ["run_id"],
            spread_by=["episode"],
        )
        .groupBy("experiment_id", "trial", "episode", "t")
        .agg(
            *[pivot_column(agent, "cum_pnl", "pnl") for agent in agents],
            *[pivot_column(agent, "inventory", "inventory") for agent in ("PPO", "AS")],
        )
        .withColumn("ppo_lead", F.col("ppo_pnl") - best_baseline)
    )
