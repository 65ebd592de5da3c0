"""Build back-test agents by name."""

from collections.abc import Sequence

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.quotes import Agent
from quotelab.learning.network import Network, NetworkAgent, read_checkpoints
from quotelab.operators.backtest import build_baseline_agents
from quotelab.settings import MarketSettings

POLICY_AGENT = "PPO"
RULE_AGENTS = ("FIXED", "INV", "AS")

# Listed in tie-breaking order.
ALL_AGENTS = (POLICY_AGENT, "AS", "FIXED", "RANDOM", "INV")


def load_checkpoint(
    spark: SparkSession, checkpoints: str, policy_id: int | None = None
) -> Row | None:
    """Load the checkpoint for `policy_id`, raising ValueError if it is missing.

    If no ID is given, return the latest checkpoint, or None if there are none.
    """
    checkpoints_df = read_checkpoints(spark, checkpoints)
    if policy_id is not None:
        checkpoints_df = checkpoints_df.where(F.col("policy_id") == policy_id)
    latest_checkpoint = checkpoints_df.orderBy(F.desc("policy_id")).first()
    if policy_id is not None and latest_checkpoint is None:
        raise ValueError(f"{checkpoints} has no policy {policy_id}")
    return latest_checkpoint


def build_agents(
    spark: SparkSession,
    names: Sequence[str],
    settings: MarketSettings,
    checkpoints: str | None = None,
    policy_id: int | None = None,
) -> dict[str, Agent]:
    """Build baseline and PPO agents by case-insensitive name. PPO is skipped if no checkpoint is available."""
    baseline_names = [name for name in names if name.upper() != POLICY_AGENT]
    checkpoint = (
        load_checkpoint(spark, checkpoints, policy_id)
        if checkpoints and len(baseline_names) < len(names)
        else None
    )
    policy_agents = (
        {}
        if checkpoint is None
        else {POLICY_AGENT: NetworkAgent(Network.from_row(checkpoint), settings)}
    )
    return policy_agents | build_baseline_agents(baseline_names, settings)
