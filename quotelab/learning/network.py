"""The quoting network: an input normaliser, two tanh layers, three action heads and a value head."""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from quotelab.functions.observations import FEATURE_SETS, NUM_FEATURES
from quotelab.functions.quotes import Action, State
from quotelab.functions.stats import EPSILON
from quotelab.session import materialize
from quotelab.settings import MarketSettings
from quotelab.sources.schemas import POLICY_CHECKPOINTS
from quotelab.sources.store import read_dataset

WEIGHT_NAMES = ("w1", "b1", "w2", "b2", "w3", "b3")

# Output layout: logits for ten bid offsets, ten ask offsets and five sizes, followed by the state value.
HEADS = (slice(0, 10), slice(10, 20), slice(20, 25))
VALUE_INDEX = 25
HEAD_STARTS = np.array([head.start for head in HEADS])
HEAD_SIZES = np.array([head.stop - head.start for head in HEADS])

# Depending on the batch size, matrix multiplication can give identical units logits that differ in the last bit.
TIE_TOLERANCE = 1e-12

# Maximum number of networks (about 160 KB each) sent to the tasks in one batch.
TEAM_SIZE = 32


def forward_pass(
    weights: Sequence[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the activations of both hidden layers and the outputs, one row per input row."""
    w1, b1, w2, b2, w3, b3 = weights
    hidden1 = np.tanh(inputs @ w1.mT + b1)
    hidden2 = np.tanh(hidden1 @ w2.mT + b2)
    return hidden1, hidden2, hidden2 @ w3.mT + b3


def reduce_per_head(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce the values within each head and broadcast the result back to the head's width."""
    return reduction.reduceat(values, HEAD_STARTS, axis=1).repeat(HEAD_SIZES, axis=1)


def log_softmax_per_head(outputs: np.ndarray) -> np.ndarray:
    """Return the log probability of each choice within its head."""
    logits = outputs[:, :VALUE_INDEX] - reduce_per_head(
        np.maximum, outputs[:, :VALUE_INDEX]
    )
    return logits - np.log(reduce_per_head(np.add, np.exp(logits)))


def action_output_indices(actions: np.ndarray) -> np.ndarray:
    """Map each action component to its index in the network outputs."""
    return actions + HEAD_STARTS


def greedy_action(outputs: np.ndarray) -> Action:
    """Select the argmax of each head, breaking ties by lowest index."""
    logits = outputs[:, :VALUE_INDEX]
    is_best = logits >= reduce_per_head(np.maximum, logits) - TIE_TOLERANCE
    return Action(*(is_best[:, head].argmax(axis=1) for head in HEADS))


def sample_action(outputs: np.ndarray, noise: Action) -> Action:
    """Sample from each head by inverse transform sampling, using the uniform draws in `noise`."""
    probs = np.exp(log_softmax_per_head(outputs))
    return Action(
        *(
            (probs[:, head].cumsum(1)[:, :-1] <= draw[:, None]).sum(1)
            for head, draw in zip(HEADS, noise)
        )
    )


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True, eq=False)
class Network:
    """Weights and normaliser statistics, held as float64 values that are exactly representable in float32."""

    weights: tuple[np.ndarray, ...]
    obs_count: int
    obs_mean: np.ndarray
    obs_var: np.ndarray

    @classmethod
    def untrained(cls, seed: int, hidden: int = 128) -> "Network":
        rng = np.random.default_rng(seed)
        weights = [
            rng.uniform(-1, 1, shape) / np.sqrt(fan_in)
            for fan_in, units in itertools.pairwise(
                (NUM_FEATURES, hidden, hidden, VALUE_INDEX + 1)
            )
            for shape in ((units, fan_in), units)
        ]
        return cls((), 0, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES)).with_weights(
            weights
        )

    @classmethod
    def from_row(cls, row: Row) -> "Network":
        weights = tuple(np.array(row[name]) for name in WEIGHT_NAMES)
        return cls(
            weights,
            row["obs_count"],
            np.array(row["obs_mean"]),
            np.array(row["obs_var"]),
        )

    def to_row(self) -> dict:
        arrays = {
            "obs_mean": self.obs_mean,
            "obs_var": self.obs_var,
            **dict(zip(WEIGHT_NAMES, self.weights)),
        }
        return {
            "obs_count": self.obs_count,
            **{name: values.tolist() for name, values in arrays.items()},
        }

    def with_weights(self, weights: Sequence[np.ndarray]) -> "Network":
        return replace(self, weights=tuple(map(_round_to_float32, weights)))

    def having_seen(
        self, count: int, mean: Sequence[float], variance: Sequence[float]
    ) -> "Network":
        """Return a copy with a buffer's statistics averaged into the normaliser, weighted by observation count."""
        counts = [self.obs_count, count]
        return replace(
            self,
            obs_count=self.obs_count + count,
            obs_mean=_round_to_float32(
                np.average([self.obs_mean, mean], axis=0, weights=counts)
            ),
            obs_var=_round_to_float32(
                np.average([self.obs_var, variance], axis=0, weights=counts)
            ),
        )

    def normalise(self, obs: np.ndarray) -> np.ndarray:
        return (
            (obs - self.obs_mean) / np.sqrt(self.obs_var + EPSILON)
            if self.obs_count
            else obs
        )

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        return forward_pass(self.weights, inputs)[-1]

    def is_finite(self) -> bool:
        return all(
            np.isfinite(values).all()
            for values in (*self.weights, self.obs_mean, self.obs_var)
        )


def _round_to_float32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).astype(np.float64)


def _build_observation(state: State, settings: MarketSettings) -> np.ndarray:
    obs = np.empty((len(state.mid), NUM_FEATURES))
    for i, feature in enumerate(FEATURE_SETS[settings.feature_set](state)):
        obs[:, i] = feature
    return obs


@dataclass(frozen=True)
class NetworkAgent:
    """A trading agent backed by a network. Acts greedily, or samples its actions if `uses_noise` is set."""

    network: Network
    settings: MarketSettings
    uses_noise: bool = False

    def __call__(self, state: State) -> Action:
        obs = _build_observation(state, self.settings)
        outputs = self.network.outputs(
            self.network.normalise(obs) if self.settings.normalise else obs
        )
        return (
            sample_action(outputs, state.noise)
            if self.uses_noise
            else greedy_action(outputs)
        )


class MultiNetworkAgent:
    """An agent backed by several networks, each sampling actions for a contiguous lane range sized by `lane_counts`."""

    def __init__(
        self,
        networks: Sequence[Network],
        lane_counts: Sequence[int],
        settings: MarketSettings,
    ):
        self.settings = settings
        self.bounds = np.cumsum([0, *lane_counts])
        # Small-batch matrix multiplication is fastest when the transposed weights are contiguous.
        self.networks = [
            replace(network, weights=tuple(map(np.asfortranarray, network.weights)))
            for network in networks
        ]

    def __call__(self, state: State) -> Action:
        obs = _build_observation(state, self.settings)
        offsets = state.lane.searchsorted(self.bounds).tolist()
        outputs = [
            network.outputs(
                network.normalise(obs[row_slice])
                if self.settings.normalise
                else obs[row_slice]
            )
            for network, row_slice in zip(
                self.networks, map(slice, offsets, offsets[1:])
            )
            if row_slice.start < row_slice.stop
        ]
        return sample_action(np.concatenate(outputs), state.noise)


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read checkpoints from Parquet files or a training job's output directory, preferring the best to the latest."""
    return read_dataset(spark, path, "best", "checkpoints", schema=POLICY_CHECKPOINTS)


def map_network_batches(
    checkpoints: DataFrame,
    func: Callable[[dict], DataFrame],
    load: Callable[[Row], object] = Network.from_row,
) -> DataFrame:
    """Apply `func` to the networks of a checkpoint table in batches of at most `TEAM_SIZE`, and union the results.

    With more than one batch, each result is materialized before the next batch is loaded.
    """

    def load_batch(rows: Sequence[Row]) -> dict:
        return {row["policy_id"]: load(row) for row in rows}

    first_rows = checkpoints.take(TEAM_SIZE + 1)
    if len(first_rows) <= TEAM_SIZE:
        return func(load_batch(first_rows))
    rows = checkpoints.repartition(
        checkpoints.count() // TEAM_SIZE + 1
    ).toLocalIterator()
    results = []
    while batch := list(itertools.islice(rows, TEAM_SIZE)):
        results.append(materialize(func(load_batch(batch)), "team"))
    return reduce(DataFrame.unionByName, results)
