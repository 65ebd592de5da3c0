"""What-if analyses of logged steps under alternative strategies, latencies, fill models and rewards."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotelab.functions.rewards import AdaptiveReward
from quotelab.functions.strategies import FixedSpread, InventorySkew
from quotelab.operators import open_loop, rescoring
from quotelab.settings import HARSH, PLAIN
from quotelab.sources.tables import read_table, read_tables


def rule_strategy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed-spread and inventory-skew strategy quotes for each logged state."""
    strategies = {"FIXED": FixedSpread(), "INV": InventorySkew()}
    return open_loop.strategy_quotes(
        read_table(spark, data_dir, "step_traces"), strategies
    )


def reservation_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Avellaneda-Stoikov reservation price, optimal spread and action for each logged state."""
    return open_loop.reservation_quotes(read_table(spark, data_dir, "step_traces"))


def latency_aligned_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each logged action with the market state after two ticks of latency."""
    return open_loop.align_with_latency(read_table(spark, data_dir, "step_traces"))


def logged_quote_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged actions to compute their PnL under the exponential fill model."""
    steps = read_table(spark, data_dir, "step_traces")
    return open_loop.replay_actions(steps, [PLAIN.latency], PLAIN).drop("latency")


def harsh_quote_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged actions with higher latency, volatility-aware fills, slippage, drift and the adaptive reward."""
    steps = read_table(spark, data_dir, "step_traces")
    return open_loop.rewarded_replay(steps, replace(HARSH, reward=AdaptiveReward()))


def latency_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's results when its logged actions are replayed at increasing latencies."""
    return open_loop.sweep_latencies(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def base_reward_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each logged step with the base reward."""
    return rescoring.base_rewards(read_table(spark, data_dir, "step_traces"))


def adaptive_reward_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each logged step with the volatility-adaptive reward, using its run's settings."""
    return rescoring.adaptive_rewards(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def risk_sweep_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each agent's logged episodes for every penalty and position limit in the risk grid."""
    return rescoring.sweep_adaptive_rewards(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )
