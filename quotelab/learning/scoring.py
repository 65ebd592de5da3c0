"""Batch scoring of stored steps and computation of the proximal policy optimisation (PPO) loss."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.observations import NUM_FEATURES
from quotelab.functions.quotes import Action
from quotelab.functions.stats import EPSILON
from quotelab.learning.network import (
    HEADS,
    VALUE_INDEX,
    Network,
    action_output_indices,
    log_softmax_per_head,
    to_matrix,
    greedy_action,
)

SCORE_COLUMNS = ("state_value", "log_prob", "entropy")


@dataclass(frozen=True)
class PPOObjective:
    """The clipped objective of proximal policy optimisation (Schulman et al., 2017)."""

    clip: float = 0.2
    value_weight: float = 0.5
    entropy_weight: float = 0.01


def with_scores(steps: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    """Score each step with the network for its `policy_id`, dropping steps that have no matching network.

    Adds the greedy action, `state_value`, the `log_prob` of the logged action and the policy's `entropy`.
    """
    fields = [f"{name} int" for name in Action._fields] + [
        f"{name} double" for name in SCORE_COLUMNS
    ]

    @F.arrow_udf(", ".join(fields))
    def score_batch(policy_ids: pa.Array, obs: pa.Array, actions: pa.Array) -> pa.Array:
        ids = policy_ids.to_numpy()
        inputs = to_matrix(obs, NUM_FEATURES).astype(np.float64)
        action_indices = action_output_indices(to_matrix(actions, len(HEADS)))
        greedy_actions = np.empty((len(HEADS), len(ids)), np.int32)
        scores = np.empty((len(SCORE_COLUMNS), len(ids)))
        for policy_id in np.unique(ids):
            mask = ids == policy_id
            network = networks[policy_id]
            outputs = network.outputs(network.normalise(inputs[mask]))
            log_probs = log_softmax_per_head(outputs)
            probs = np.exp(log_probs)
            greedy_actions[:, mask] = greedy_action(outputs)
            scores[:, mask] = (
                outputs[:, VALUE_INDEX],
                np.take_along_axis(log_probs, action_indices[mask], axis=1).sum(axis=1),
                -(probs * np.log(probs + EPSILON)).sum(axis=1),
            )
        return pa.StructArray.from_arrays(
            [*greedy_actions, *scores], [*Action._fields, *SCORE_COLUMNS]
        )

    matched_steps = steps.where(F.col("policy_id").isin(list(networks)))
    return matched_steps.withColumn(
        "score", score_batch("policy_id", "obs", "actions")
    ).select(*steps.columns, "score.*")


def with_old_log_prob(steps: DataFrame) -> DataFrame:
    """Sum the stored per-head log probabilities into `old_log_prob`."""
    sum_expr = " + ".join(f"double(log_probs[{i}])" for i in range(len(HEADS)))
    return steps.withColumn("old_log_prob", F.expr(sum_expr)).drop("log_probs")


def compute_losses(
    scored: DataFrame,
    *keys: str,
    objective: PPOObjective = PPOObjective(),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the PPO loss terms and the KL divergence from the logged policy for each group of scored steps."""
    ratio = F.expr("exp(log_prob - old_log_prob)")
    advantage = F.col("std_advantage")
    clipped = F.least(
        F.greatest(ratio, F.lit(1 - objective.clip)), F.lit(1 + objective.clip)
    )
    actor_loss = F.avg(-F.least(ratio * advantage, clipped * advantage))
    value_loss = F.expr("avg(pow(state_value - value_target, 2))")
    entropy = F.avg("entropy")
    return scored.groupBy(*keys).agg(
        F.count("*").alias("steps"),
        actor_loss.alias("actor_loss"),
        value_loss.alias("value_loss"),
        entropy.alias("mean_entropy"),
        (
            actor_loss
            + objective.value_weight * value_loss
            - objective.entropy_weight * entropy
        ).alias("total_loss"),
        F.expr("avg(old_log_prob - log_prob) AS kl_div"),
        *also,
    )
