"""A single proximal policy optimisation (PPO) update within a task: fill a rollout buffer, then train on it.

Simulating a tick costs about the same for few episodes as for many. Each trainee's update is therefore a generator
that yields rollout requests, so that `run_in_lockstep` can batch the simulation across trainees.
"""

import math
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.quotes import Action
from quotelab.functions.rewards import AdaptiveReward, StepOutcome, Reward
from quotelab.functions.volatility import Z_WINDOW, z_scores
from quotelab.learning.experience import OBSERVATION_INPUTS, build_observations
from quotelab.learning.network import (
    VALUE_INDEX,
    MultiNetworkAgent,
    Network,
    action_output_indices,
    log_softmax_per_head,
)
from quotelab.learning.updates import Batch, Learner, Optimiser
from quotelab.operators.backtest import (
    FILL_DRAW_COLUMNS,
    MARKET_STATE_SCHEMA,
    NOISE_COLUMNS,
    SLIPPAGE_DRAW_COLUMNS,
    STATE_INPUTS,
    STEP_OUTCOME,
    Arrays,
    MarketState,
    trade_episodes,
)
from quotelab.operators.rollouts import (
    BUFFER_SIZE,
    AdvantageEstimator,
    standardise_segments,
)
from quotelab.settings import REALISTIC, MarketSettings

LOG_INPUTS = ["filled_bid", "filled_ask", "inventory", "pnl", "reward"]
TRACE_COLUMNS = [
    *STATE_INPUTS,
    *OBSERVATION_INPUTS,
    *STEP_OUTCOME,
    "filled_bid",
    "filled_ask",
    "done",
]
FEWEST_LANES, MOST_LANES = 16, 256

UPDATE_LOG_SCHEMA = """
    update int, timesteps bigint, episodes bigint, reward double, policy_loss double, value_loss double, entropy double,
    kl_div double, capped_share double, learning_rate double, entropy_coef double
"""
EPISODE_LOG_SCHEMA = """
    update int, symbol string, episode bigint, episode_length bigint, pnl double, reward double, fill_rate double,
    total_trades bigint, mean_inventory double, inv_var double, max_dd double, stopped boolean
"""
PARTIAL_EPISODE_SCHEMA = f"""
    symbol string, number bigint, midprice array<double>, spread array<double>, seed array<bigint>,
    state struct<{MARKET_STATE_SCHEMA}>, steps struct<{", ".join(f"{name} array<double>" for name in LOG_INPUTS)}>
"""
ROLLOUT_STATE_SCHEMA = (
    f"recent_vols array<double>, cut struct<{PARTIAL_EPISODE_SCHEMA}>"
)


class Episode(NamedTuple):
    symbol: str
    number: int
    midprice: np.ndarray
    spread: np.ndarray


class Attempt(NamedTuple):
    """A single run of an episode: its random `seed`, its current `state` and the `steps` logged so far."""

    episode: Episode
    seed: Sequence[int]
    state: MarketState = MarketState()
    steps: Mapping[str, Sequence[float]] = dict.fromkeys(LOG_INPUTS, ())

    def ticks_left(self) -> Arrays:
        """Return the remaining ticks. Random draws cover the whole episode, so buffer boundaries don't affect them."""
        rng = np.random.default_rng([part % 2**64 for part in self.seed])
        num_ticks = len(self.episode.midprice)
        ticks = {
            "t": np.arange(num_ticks),
            "midprice": self.episode.midprice,
            "spread": self.episode.spread,
        }
        ticks |= {
            name: rng.random(num_ticks) for name in (*FILL_DRAW_COLUMNS, *NOISE_COLUMNS)
        }
        ticks |= {
            name: rng.standard_normal(num_ticks) for name in SLIPPAGE_DRAW_COLUMNS
        }
        return {
            name: values[len(self.steps["pnl"]) :] for name, values in ticks.items()
        }

    def after(self, steps: Arrays, latency: int) -> "Attempt":
        logged = {
            name: np.concatenate([self.steps[name], steps[name]]) for name in LOG_INPUTS
        }
        return self._replace(state=self.state.after(steps, latency), steps=logged)


def pack_episodes(ticks: DataFrame) -> DataFrame:
    """Aggregate to one row per `symbol` and `episode`, with the tick count in `ticks` and the prices as arrays."""
    price_paths = ticks.groupBy("symbol", "episode").agg(
        F.expr("sort_array(collect_list(struct(t, midprice, spread))) AS path")
    )
    return price_paths.selectExpr(
        "symbol", "episode", "size(path) AS ticks", "path.midprice", "path.spread"
    )


def unpack_episodes(packed: pa.Table) -> list[Episode]:
    keys = (packed[name].to_pylist() for name in ("symbol", "episode"))
    prices = (
        [row.values.to_numpy() for row in packed[name]]
        for name in ("midprice", "spread")
    )
    return list(map(Episode, *keys, *prices))


@dataclass(frozen=True)
class RolloutSettings:
    """The market, reward function, advantage estimator and buffer size used for rollouts."""

    market: MarketSettings = REALISTIC
    reward: Reward = AdaptiveReward()
    advantage: AdvantageEstimator = AdvantageEstimator()
    buffer_size: int = BUFFER_SIZE


@dataclass(frozen=True, eq=False)
class Trainee:
    """Training state carried from one update to the next.

    `started` counts the episodes started, and `cut` is the episode left unfinished by the last buffer, if any.
    `recent_vols` carries the reward's volatility window across buffers.
    If `reward_scale` is unset, it is calibrated on the first buffer to bring the value targets to about 1; larger
    targets would let the value loss dominate the layers shared with the policy.
    """

    learner: Learner
    reward_scale: float | None = None
    updates: int = 0
    started: int = 0
    recent_vols: Sequence[float] = field(default_factory=list)
    cut: Attempt | None = None

    def carried(self) -> dict:
        """Serialise the state carried over to the next buffer as a row matching `ROLLOUT_STATE_SCHEMA`."""
        partial_episode = self.cut and {
            **self.cut._asdict(),
            **self.cut.episode._asdict(),
            "state": self.cut.state._asdict(),
        }
        return {"recent_vols": self.recent_vols, "cut": partial_episode}

    def carrying(self, row: Mapping) -> "Trainee":
        if partial_episode := row["cut"]:
            episode = Episode(
                partial_episode["symbol"],
                partial_episode["number"],
                np.array(partial_episode["midprice"]),
                np.array(partial_episode["spread"]),
            )
            partial_episode = Attempt(
                episode,
                partial_episode["seed"],
                MarketState(**partial_episode["state"]),
                partial_episode["steps"],
            )
        return replace(self, recent_vols=row["recent_vols"], cut=partial_episode)


class UpdateResult(NamedTuple):
    trainee: Trainee
    line: dict
    episode_lines: list[dict]


class RolloutRequest(NamedTuple):
    """A request for the remaining steps of the attempts, concatenated in order. Only the first `steps` are used."""

    network: Network
    attempts: Sequence[Attempt]
    steps: int


def _simulate_requests(
    requests: Sequence[RolloutRequest], market: MarketSettings
) -> list[Arrays]:
    """Simulate each request with sampled actions. An attempt stops once its next step would exceed the step limit."""
    networks, attempt_groups, step_limits = zip(*requests)
    attempts = [attempt for group in attempt_groups for attempt in group]
    lane_counts = list(map(len, attempt_groups))
    chunks = [attempt.ticks_left() for attempt in attempts]
    bounds = np.cumsum([0, *lane_counts])
    tick_offsets = np.cumsum([0, *(len(chunk["t"]) for chunk in chunks)])
    ticks = _concat_arrays(chunks)
    states = {
        offset: [attempt.state] for offset, attempt in zip(tick_offsets, attempts)
    }
    first_lane = np.repeat(bounds[:-1], lane_counts)
    lane_limits = np.repeat(step_limits, lane_counts)

    def needs_more_steps(step_counts: np.ndarray) -> np.ndarray:
        cumulative_steps = step_counts[0].cumsum()
        return (
            cumulative_steps - (cumulative_steps - step_counts[0])[first_lane]
            < lane_limits
        )

    agent = MultiNetworkAgent(networks, lane_counts, market)
    ((rows, steps),) = trade_episodes(
        ticks, [agent], market, TRACE_COLUMNS, states=states, wanted=needs_more_steps
    )
    steps, offsets = steps | {"t": ticks["t"][rows]}, rows.searchsorted(
        tick_offsets[bounds]
    )
    return [
        {name: values[row_slice] for name, values in steps.items()}
        for row_slice in map(slice, offsets, offsets[1:])
    ]


def _batch_requests(
    requests: Mapping[int, RolloutRequest],
) -> Iterator[dict[int, RolloutRequest]]:
    """Yield the requests in batches of at most `MOST_LANES` attempts. An oversized request gets its own batch."""
    batch = {}
    for key, request in requests.items():
        if (
            batch
            and sum(len(other.attempts) for other in (*batch.values(), request))
            > MOST_LANES
        ):
            yield batch
            batch = {}
        batch[key] = request
    yield batch


def run_in_lockstep(
    jobs: Sequence[Generator[RolloutRequest, Arrays, object]], market: MarketSettings
) -> list:
    """Run the jobs to completion, simulating their requests in batches, and return their results in order."""
    results, requests = [None] * len(jobs), {}

    def resume(key: int, steps: Arrays | None) -> None:
        try:
            requests[key] = jobs[key].send(steps)
        except StopIteration as exc:
            results[key] = exc.value
            requests.pop(key, None)

    for key in range(len(jobs)):
        resume(key, None)
    while requests:
        for batch in list(_batch_requests(requests)):
            for key, steps in zip(
                batch, _simulate_requests(list(batch.values()), market)
            ):
                resume(key, steps)
    return results


def _concat_arrays(chunks: Sequence[Arrays]) -> Arrays:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


class RolloutBuffer(NamedTuple):
    """A buffer's steps, the next observation, the completed attempts and the updated training state."""

    steps: Arrays
    next_obs: np.ndarray
    finished: list[Attempt]
    trainee: Trainee


def fill_buffer(
    trainee: Trainee,
    get_episode: Callable[[int], Episode],
    settings: RolloutSettings,
    seed: Sequence[int],
) -> RolloutBuffer:
    """Fill a rollout buffer, resuming any unfinished episode and then starting new ones from index `trainee.started`.

    Episodes are simulated in parallel, which overshoots the end of the buffer. The excess steps are discarded: the next
    buffer re-simulates them from the state at the boundary, using the updated network.
    """
    return run_in_lockstep(
        [_fill_buffer_job(trainee, get_episode, settings, seed)], settings.market
    )[0]


def _fill_buffer_job(
    trainee: Trainee,
    get_episode: Callable[[int], Episode],
    settings: RolloutSettings,
    seed: Sequence[int],
) -> Generator[RolloutRequest, Arrays, RolloutBuffer]:
    size = settings.buffer_size
    market = settings.market
    resumed = [trainee.cut] if trainee.cut else []
    chunks = []
    num_simulated = 0
    num_steps = 0
    attempts = list(resumed)
    while (remaining := size - num_steps) > 0:
        num_lanes = min(
            remaining,
            MOST_LANES,
            max(
                FEWEST_LANES,
                math.ceil(2 * remaining * num_simulated / max(num_steps, 1)),
            ),
        )
        start = trainee.started + len(attempts) - len(resumed)
        attempts += [
            Attempt(get_episode(index), [*seed, index, 1])
            for index in range(start, start + num_lanes)
        ]
        chunks.append(
            (
                yield RolloutRequest(
                    trainee.learner.network, attempts[num_simulated:], remaining + 1
                )
            )
        )
        num_simulated = len(attempts)
        num_steps = num_steps + len(chunks[-1]["t"])

    all_steps = _concat_arrays(chunks)
    steps = {name: values[:size] for name, values in all_steps.items()}
    next_obs = np.column_stack(
        build_observations(
            {name: values[: size + 1][-1:] for name, values in all_steps.items()},
            market,
        )
    )
    vols = np.concatenate([trainee.recent_vols, steps["vol_after"]])
    steps["vol_z"] = z_scores(vols)[-size:]
    steps["reward"] = settings.reward(*(steps[name] for name in StepOutcome._fields))
    bounds = [0, *np.flatnonzero(steps["done"][:-1]) + 1, size]
    used_attempts = [
        attempt.after(
            {name: values[row_slice] for name, values in steps.items()}, market.latency
        )
        for attempt, row_slice in zip(attempts, map(slice, bounds, bounds[1:]))
    ]
    started = trainee.started + len(used_attempts) - len(resumed)
    partial_episode = None if steps["done"][-1] else used_attempts.pop()
    return RolloutBuffer(
        steps,
        next_obs,
        used_attempts,
        replace(
            trainee,
            started=started,
            recent_vols=vols[1 - Z_WINDOW :],
            cut=partial_episode,
        ),
    )


def _build_episode_log(attempt: Attempt) -> dict:
    steps = attempt.steps
    fills = steps["filled_bid"] + steps["filled_ask"]
    inventory = steps["inventory"]
    pnl = steps["pnl"]
    return {
        "symbol": attempt.episode.symbol,
        "episode": attempt.episode.number,
        "episode_length": len(fills),
        "pnl": pnl[-1],
        "reward": steps["reward"].sum(),
        "fill_rate": (fills > 0).mean(),
        "total_trades": int(fills.sum()),
        "mean_inventory": inventory.mean(),
        "inv_var": inventory.var(),
        "max_dd": (np.maximum.accumulate(pnl) - pnl).max(),
        "stopped": attempt.state.stopped,
    }


def run_update(
    trainee: Trainee,
    get_episode: Callable[[int], Episode],
    settings: RolloutSettings,
    optimiser: Optimiser,
    seed: Sequence[int],
) -> UpdateResult:
    """Fill a buffer and train on it. If it ends mid-episode, bootstrap from the value of the next state.

    Training uses the same normaliser as the rollout; its statistics are only updated afterwards. All random draws are
    determined by the seed, the update number and the episode indices.
    """
    return run_in_lockstep(
        [update_job(trainee, get_episode, settings, optimiser, seed)], settings.market
    )[0]


def update_job(
    trainee: Trainee,
    get_episode: Callable[[int], Episode],
    settings: RolloutSettings,
    optimiser: Optimiser,
    seed: Sequence[int],
) -> Generator[RolloutRequest, Arrays, UpdateResult]:
    """Generator version of `run_update`, for use with `run_in_lockstep`."""
    rng = np.random.default_rng([part % 2**64 for part in (*seed, trainee.updates)])
    network = trainee.learner.network
    steps, next_obs, finished, next_trainee = yield from _fill_buffer_job(
        trainee, get_episode, settings, seed
    )
    rewards = steps["reward"]

    estimator = settings.advantage
    obs = np.column_stack(build_observations(steps, settings.market))
    horizon = 1 / max(1 - estimator.discount * estimator.smoothing, 0.001)
    scale = trainee.reward_scale or 1 / (
        horizon * (math.sqrt(np.mean(rewards**2)) or 1.0)
    )
    inputs = network.normalise(obs) if settings.market.normalise else obs
    outputs = network.outputs(inputs)
    action_indices = action_output_indices(
        np.column_stack([steps[name] for name in Action._fields]).astype(int)
    )
    last_value = network.outputs(
        network.normalise(next_obs) if settings.market.normalise else next_obs
    )[0, VALUE_INDEX]
    advantage = estimator.of(
        scale * rewards, outputs[:, VALUE_INDEX], steps["done"], last_value
    )
    old_log_prob = np.take_along_axis(
        log_softmax_per_head(outputs), action_indices, axis=1
    ).sum(axis=1)
    buffer = Batch(
        inputs,
        action_indices,
        old_log_prob,
        standardise_segments(advantage),
        advantage + outputs[:, VALUE_INDEX],
    )
    learner, metrics = trainee.learner.after(buffer, optimiser, rng)
    if settings.market.normalise:
        learner = replace(
            learner,
            network=learner.network.having_seen(
                len(obs), obs.mean(axis=0), obs.var(axis=0)
            ),
        )

    update_number = trainee.updates + 1
    update_log = {
        "update": update_number,
        "timesteps": update_number * settings.buffer_size,
        "episodes": next_trainee.started - trainee.started,
        "reward": rewards.mean(),
        **metrics._asdict(),
        "learning_rate": optimiser.learning_rate,
        "entropy_coef": optimiser.objective.entropy_weight,
    }
    episode_logs = [
        {"update": update_number, **_build_episode_log(attempt)} for attempt in finished
    ]
    return UpdateResult(
        replace(
            next_trainee, learner=learner, reward_scale=scale, updates=update_number
        ),
        update_log,
        episode_logs,
    )
