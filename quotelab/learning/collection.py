"""Rollout buffer collection from frozen networks.

With fixed weights, an episode's steps don't depend on where the buffer boundaries fall. All episodes are therefore
simulated in parallel, then concatenated and split into buffers.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.observations import NUM_FEATURES
from quotelab.functions.quotes import Action
from quotelab.functions.volatility import Z_WINDOW
from quotelab.learning.experience import OBSERVATION_INPUTS, build_observations
from quotelab.learning.network import (
    HEADS,
    VALUE_INDEX,
    Network,
    NetworkAgent,
    action_output_indices,
    log_softmax_per_head,
    to_matrix,
)
from quotelab.operators.backtest import backtest
from quotelab.operators.rollouts import with_advantages
from quotelab.operators.series import POSITION, Series, running_sum
from quotelab.session import materialize
from quotelab.settings import MarketSettings

EPISODE_KEYS = ["policy_id", "symbol", "episode"]
STEP_COLUMNS = [
    "rollout",
    "slot",
    "obs",
    "actions",
    "log_probs",
    "reward",
    "done",
    "value_est",
]
POLICY_EPISODES = Series(["policy_id"], ["symbol", "episode"])


class Cursor(NamedTuple):
    """A network's resume point: the number of steps `collected`, the episode to replay from and its start `position`.

    The replay starts early enough to restore the reward's volatility window.
    """

    collected: int = 0
    symbol: str = ""
    episode: int = 0
    position: int = 0


def get_cursors(rollout_steps: DataFrame, buffer_size: int) -> dict[int, Cursor]:
    """Return the resume cursor for each network in the stored buffers."""
    steps = rollout_steps.selectExpr(
        *EPISODE_KEYS, "episode_t", f"bigint(rollout) * {buffer_size} + t AS {POSITION}"
    )
    newest_first = Window.partitionBy("policy_id").orderBy(F.desc(POSITION))
    recent_steps = steps.withColumn("age", F.row_number().over(newest_first)).where(
        F.col("age") <= Z_WINDOW
    )
    cursors = recent_steps.groupBy("policy_id").agg(
        F.expr(f"max({POSITION}) + 1"),
        F.expr(f"min(struct(symbol, episode, {POSITION} - episode_t))"),
    )
    return {
        policy_id: Cursor(collected, *restart)
        for policy_id, collected, restart in cursors.collect()
    }


def _score_actions(networks: Mapping[int, Network], market: MarketSettings) -> Column:
    @F.arrow_udf("log_probs array<double>, value_est double")
    def score_batch(policy_ids: pa.Array, obs: pa.Array, actions: pa.Array) -> pa.Array:
        ids = policy_ids.to_numpy()
        inputs = to_matrix(obs, NUM_FEATURES)
        outputs = np.empty((len(ids), VALUE_INDEX + 1))
        for policy_id in np.unique(ids):
            mask = ids == policy_id
            network = networks[policy_id]
            outputs[mask] = network.outputs(
                network.normalise(inputs[mask]) if market.normalise else inputs[mask]
            )
        action_log_probs = np.take_along_axis(
            log_softmax_per_head(outputs),
            action_output_indices(to_matrix(actions, len(HEADS))),
            axis=1,
        )
        log_probs = pa.ListArray.from_arrays(
            np.arange(0, action_log_probs.size + 1, len(HEADS)),
            action_log_probs.ravel(),
        )
        return pa.StructArray.from_arrays(
            [log_probs, outputs[:, VALUE_INDEX]], ["log_probs", "value_est"]
        )

    return score_batch("policy_id", "obs", "actions")


def _sample_steps(
    episodes: DataFrame,
    networks: Mapping[int, Network],
    market: MarketSettings,
    seed: int,
) -> DataFrame:
    agents = {
        str(key): NetworkAgent(network, market, uses_noise=True)
        for key, network in networks.items()
    }
    columns = [*Action._fields, *OBSERVATION_INPUTS, "reward", "done"]
    trace = backtest(episodes, ["symbol"], agents, market, columns, seed)
    steps = trace.withColumns(
        {
            "policy_id": F.col("agent").cast("bigint"),
            "obs": F.array(*build_observations(trace, market)),
            "actions": F.array(*Action._fields),
        }
    )
    scored = steps.withColumn("judgement", _score_actions(networks, market))
    return materialize(
        scored.select(
            *EPISODE_KEYS, "t", "obs", "actions", "reward", "done", "judgement.*"
        ),
        "sampled-steps",
    )


def _collect_required_steps(
    episodes: DataFrame,
    networks: Mapping[int, Network],
    market: MarketSettings,
    seed: int,
    required_steps: int,
) -> DataFrame:
    """Simulate only the leading episodes, retrying with more while early stops leave any network short of steps."""
    episode_ids = episodes.where("t = 1").select("symbol", "episode")
    limit = math.ceil(2 * required_steps / market.episode_length)
    while True:
        leading = episode_ids.orderBy("symbol", "episode").limit(limit)
        num_episodes, last = leading.agg(
            F.count("*"), F.max(F.struct("symbol", "episode"))
        ).first()
        if num_episodes < limit:
            return _sample_steps(episodes, networks, market, seed)
        steps = _sample_steps(
            episodes.where(~_is_at_or_after(last["symbol"], last["episode"] + 1)),
            networks,
            market,
            seed,
        )
        if (
            steps.groupBy("policy_id")
            .count()
            .where(F.col("count") < required_steps)
            .isEmpty()
        ):
            return steps
        limit *= 8


def _is_at_or_after(symbol: str, episode: int) -> Column:
    return (F.col("symbol") > symbol) | (
        (F.col("symbol") == symbol) & (F.col("episode") >= episode)
    )


def collect(
    episodes: DataFrame,
    networks: Mapping[int, Network],
    market: MarketSettings,
    seed: int,
    buffer_size: int,
    cursor: Cursor = Cursor(),
    num_buffers: int | None = None,
) -> DataFrame:
    """Collect each network's steps with sampled actions, assigning `rollout` and `slot` by symbol, episode and `t`.

    Returns the rows after the cursor, up to the end of the episodes or of `num_buffers` more buffers. If a buffer ends
    mid-episode, its last row holds the next state's value in `last_value`, which is used to bootstrap its advantages.
    """
    remaining = episodes.where(_is_at_or_after(cursor.symbol, cursor.episode))
    end = math.inf
    if num_buffers is None:
        steps = _sample_steps(remaining, networks, market, seed)
    else:
        end = cursor.collected + num_buffers * buffer_size
        steps = _collect_required_steps(
            materialize(remaining, "episodes"),
            networks,
            market,
            seed,
            end - cursor.position,
        )
    lengths = steps.groupBy(*EPISODE_KEYS).agg(F.count("*").alias("length"))
    end_offsets = POLICY_EPISODES.scan(lengths, reached=running_sum("length"))
    next_value = F.lead("value_est").over(
        Window.partitionBy(*EPISODE_KEYS).orderBy("t")
    )
    indexed_steps = (
        steps.withColumn("next_value", next_value)
        .join(end_offsets, EPISODE_KEYS)
        .withColumn(POSITION, cursor.position + F.expr("reached - length + t"))
        .where((F.col(POSITION) >= cursor.collected) & (F.col(POSITION) < end))
        .selectExpr(
            "*",
            f"int({POSITION} div {buffer_size}) AS rollout",
            f"int({POSITION} % {buffer_size}) AS slot",
        )
        .selectExpr(
            *EPISODE_KEYS,
            "t",
            *STEP_COLUMNS,
            f"if(slot = {buffer_size - 1}, next_value, NULL) AS last_value",
        )
    )
    return with_advantages(indexed_steps, ["policy_id", "rollout"], order="slot").drop(
        "std_advantage"
    )


def to_rollout_steps(collected: DataFrame) -> DataFrame:
    """Convert to the `rollout_steps` schema (`run_id` is the policy id, `t` is the slot), plus lineage columns."""
    return collected.selectExpr(
        "policy_id AS run_id",
        "rollout",
        "slot AS t",
        "policy_id",
        "CAST(obs AS array<float>) AS obs",
        "actions",
        "CAST(log_probs AS array<float>) AS log_probs",
        "reward",
        "done",
        "value_est",
        "last_value",
        "symbol",
        "episode",
        "t AS episode_t",
    )
