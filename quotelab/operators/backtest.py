"""Closed-loop backtests, in which an agent's fills feed back into its next action.

Steps within an episode are therefore sequential, but episodes are independent. Spark distributes episodes across
tasks and generates all random draws. Each task then vectorises every step over dozens of episodes and all agents.
An episode can also be paused at any tick and resumed from its `MarketState`.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quotelab.functions import quotes, strategies
from quotelab.functions.draws import PortableRandomGenerator
from quotelab.functions.quotes import SIDES, Action, Agent, State
from quotelab.functions.rewards import StepOutcome
from quotelab.functions.volatility import (
    ANNUALISATION_FACTOR,
    PRICE_WINDOW,
    MIN_WARMUP_PRICES,
    Z_WINDOW,
    with_z_score,
)
from quotelab.operators.batches import rebatch_by_group
from quotelab.operators.runs import RUN_STEPS
from quotelab.session import fan_out, materialize
from quotelab.settings import MarketSettings

Arrays = dict[str, np.ndarray]

OBSERVATION_COLUMNS = ("mid", "spread", "mid_return", "vol", "diff_vol")
NOISE_COLUMNS = tuple(f"{name}_noise" for name in Action._fields)
FILL_DRAW_COLUMNS = tuple(f"{side}_draw" for side in SIDES)
SLIPPAGE_DRAW_COLUMNS = tuple(f"{side}_slip" for side in SIDES)
ACCOUNT_COLUMNS = ("inventory", "cash", "pnl")
STATE_INPUTS = (*ACCOUNT_COLUMNS, "stopped", "mid", "mid_after", *Action._fields)

# Trace columns required to compute any reward.
STEP_OUTCOME = tuple(
    "vol_after" if name == "vol_z" else name for name in StepOutcome._fields
)

# Available trace columns. The observation columns and `inventory_before` are the agent's pre-step inputs; the rest
# are post-step values. `qty` is the size of the action that reached the market. The `*_fall` columns are drawdowns
# from the episode's running maximum, and `done` marks its last step. `vol_z` can also be requested.
STEP_TYPES = {
    **dict.fromkeys(Action._fields, IntegerType()),
    **dict.fromkeys((*OBSERVATION_COLUMNS, "inventory_before"), DoubleType()),
    **dict.fromkeys(("filled_bid", "filled_ask", "stopped", "done"), BooleanType()),
    **dict.fromkeys(
        ("exec_bid", "exec_ask", "inventory", "cash", "pnl", "pnl_change"), DoubleType()
    ),
    **dict.fromkeys(("qty", "reward", "inventory_fall", "pnl_fall"), DoubleType()),
    **dict.fromkeys(
        ("mid_after", "spread_after", "vol_after", "traded_value", "spread_captured"),
        DoubleType(),
    ),
}

# Steps per batch in a task, summed over all agents. Each step uses about 200 bytes during simulation.
STEPS_IN_MEMORY = 250_000

MARKET_STATE_SCHEMA = "inventory double, cash double, pnl double, stopped boolean, mids array<double>, queue array<array<int>>"


class MarketState(NamedTuple):
    """State required to resume an agent's episode at a tick. The defaults represent a new episode.

    `mids` is the price window up to that tick, including the price impact of fills. `queue` holds the pending actions
    that have not yet reached the market, oldest first.
    """

    inventory: float = 0.0
    cash: float = 0.0
    pnl: float = 0.0
    stopped: bool = False
    mids: Sequence[float] = ()
    queue: Sequence[Sequence[int]] = ()

    def after(self, steps: Arrays, latency: int) -> "MarketState":
        """Return the state after applying `steps`, which must contain the `STATE_INPUTS` columns."""
        if not len(steps["mid"]):
            return self
        mids = [
            *self.mids[:-1],
            *steps["mid"][-PRICE_WINDOW:].tolist(),
            float(steps["mid_after"][-1]),
        ]
        actions = (
            np.column_stack([steps[name][-latency - 1 :] for name in Action._fields])
            .astype(int)
            .tolist()
        )
        balances = [float(steps[name][-1]) for name in ACCOUNT_COLUMNS]
        queue = [*self.queue, *actions][-latency - 1 :]
        return MarketState(
            *balances, bool(steps["stopped"][-1]), mids[-PRICE_WINDOW:], queue
        )


@dataclass(frozen=True)
class _ScaledInventoryStrategy:
    strategy: Agent
    divisor: float

    def __call__(self, state: State) -> Action:
        return self.strategy(state._replace(inventory=state.inventory / self.divisor))


def build_baseline_agents(
    names: Iterable[str], settings: MarketSettings
) -> dict[str, Agent]:
    """Build rule-based agents for a market by case-insensitive name: FIXED, INV, AS or RANDOM."""
    registry = {
        "FIXED": strategies.FixedSpread(),
        "INV": strategies.InventorySkew(max_inventory=settings.sizing_inventory),
        "AS": strategies.AvellanedaStoikov(max_inventory=settings.sizing_inventory),
    }
    registry = {
        name: _ScaledInventoryStrategy(agent, settings.inventory_divisor)
        for name, agent in registry.items()
    }
    registry["RANDOM"] = strategies.RandomQuotes()
    try:
        return {name.upper(): registry[name.upper()] for name in names}
    except KeyError as error:
        raise ValueError(
            f"unknown agent {error}; choose from {list(registry)}"
        ) from None


def step_draws(
    keys: Sequence[str],
    agents: Iterable[Agent],
    settings: MarketSettings,
    seed: int | str,
) -> dict[str, Column]:
    """Build the random draw columns. Draws depend only on the seed and tick key, so pausing does not affect them."""
    rng = PortableRandomGenerator(seed, *keys, "episode", "t")
    draws = {column: rng.unit(side) for column, side in zip(FILL_DRAW_COLUMNS, SIDES)}
    if settings.slippage:
        draws |= {
            column: rng.normal(side)
            for column, side in zip(SLIPPAGE_DRAW_COLUMNS, SIDES)
        }
    if any(getattr(agent, "uses_noise", False) for agent in agents):
        draws |= {
            column: rng.unit(name)
            for column, name in zip(NOISE_COLUMNS, Action._fields)
        }
    return draws


def backtest(
    episodes: DataFrame,
    keys: Sequence[str],
    agents: Mapping[str, Agent],
    settings: MarketSettings,
    columns: Sequence[str],
    seed: int | str = 42,
    scenario_keys: Sequence[str] = (),
    fill_parameters: Sequence[str] = (),
) -> DataFrame:
    """Backtest every agent on every episode, and return one row per agent and step with the given columns.

    `episodes` must contain `keys`, `episode`, `t` (consecutive from 0), `midprice` and `spread`. Every tick with a
    successor is a step, up to and including the first risk limit breach. All agents share the same random draws.
    An agent whose `uses_noise` attribute is true also receives noise draws in its state.

    The `scenario_keys` columns distinguish copies of an episode, which also share the same draws. The columns in
    `fill_parameters` override the fill model settings of the same name.
    """
    run_keys = ["agent", *keys, *scenario_keys]
    if "vol_z" in columns or (
        "reward" in columns and "vol_z" in settings.reward.inputs
    ):
        # The z-score window spans earlier episodes, which are simulated by other tasks.
        base_cols = [
            name
            for name in dict.fromkeys([*columns, *STEP_OUTCOME])
            if name not in ("vol_z", "reward")
        ]
        trace = materialize(
            backtest(
                episodes,
                keys,
                agents,
                settings,
                base_cols,
                seed,
                scenario_keys,
                fill_parameters,
            ),
            "trace",
        )
        series = replace(RUN_STEPS, keys=run_keys)
        scored = series.rolling(
            trace,
            Z_WINDOW - 1,
            lambda df, window: with_z_score(df, "vol_after", window),
        )
        reward = settings.reward(*map(F.col, StepOutcome._fields))
        return scored.withColumn("reward", reward).select(
            *run_keys, "episode", "t", *columns
        )

    step_keys = [*run_keys[1:], "episode", "t"]
    draws = step_draws(keys, agents.values(), settings, seed)
    market_cols = ["midprice", "spread", *fill_parameters]
    input_cols = ["t", *market_cols, *draws]
    arrow_types = {name: to_arrow_type(STEP_TYPES[name]) for name in columns}
    episodes_per_batch = max(
        1, STEPS_IN_MEMORY // (max(1, len(agents)) * settings.episode_length)
    )

    def simulate_batch(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ticks = {name: table[name].to_numpy() for name in input_cols}
        traces = trade_episodes(
            ticks, list(agents.values()), settings, list(arrow_types), fill_parameters
        )
        for name, (rows, trace) in zip(agents, traces):
            steps = (
                table.select(step_keys)
                .take(rows)
                .add_column(0, "agent", pa.repeat(name, len(rows)))
            )
            for column, arrow_type in arrow_types.items():
                steps = steps.append_column(
                    column, pa.array(trace[column], from_pandas=True).cast(arrow_type)
                )
            yield from steps.to_batches()

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Simulate episodes in batches, freeing each batch's arrays before reading the next."""
        for table in rebatch_by_group(batches, "t", episodes_per_batch):
            yield from simulate_batch(table)

    ticks = fan_out(
        episodes.select(*step_keys, *market_cols), *step_keys[:-1]
    ).sortWithinPartitions(*step_keys)
    fields = [
        StructField("agent", StringType()),
        *[ticks.schema[name] for name in step_keys],
    ]
    schema = StructType(
        [*fields, *[StructField(name, STEP_TYPES[name]) for name in columns]]
    )
    return ticks.withColumns(draws).mapInArrow(simulate_partition, schema)


def trade_episodes(
    ticks: Arrays,
    agents: Sequence[Agent],
    settings: MarketSettings,
    columns: Sequence[str],
    fill_parameters: Sequence[str] = (),
    states: Mapping[int, Sequence[MarketState]] | None = None,
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, Arrays]]:
    """Simulate episodes with precomputed draws. For each agent, yield the row indices of its steps and their trace.

    A new episode starts at each tick 0. `states` maps each row where a paused episode resumes to one state per agent.
    Drawdowns are measured from an episode's first tick in the input, and `done` marks its last step in the input.
    `wanted` takes the step counts so far by agent and episode, and returns a mask of the episodes to continue.
    """
    states = states or {}
    row_index, has_successor = _build_row_index(ticks["t"], list(states))
    market = {name: values[row_index] for name, values in ticks.items()}
    if fill_overrides := {name: market[name][0] for name in fill_parameters}:
        settings = replace(
            settings, fill_model=replace(settings.fill_model, **fill_overrides)
        )
    states_by_lane = dict(
        zip(np.searchsorted(row_index[0], list(states)), states.values())
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        trace = _init_trace(market, len(agents), states_by_lane, settings.latency)
        active = _simulate_episodes(
            trace, market, has_successor, agents, settings, wanted
        )
    trace = {column: _derive_column(column, trace, settings) for column in columns}
    for agent_index in range(len(agents)):
        lane, t = np.nonzero(active[:, agent_index].T)
        flat_indices = np.ravel_multi_index((t, agent_index, lane), active.shape)
        yield row_index[t, lane], {
            column: values.take(flat_indices) for column, values in trace.items()
        }


def _build_row_index(
    t: np.ndarray, resume_rows: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices (clamped to each episode's last row) and a has-successor mask, both by tick and episode."""
    is_start = t == 0
    is_start[resume_rows] = True
    if not is_start[0] or ((np.diff(t) != 1) & ~is_start[1:]).any():
        raise ValueError("the ticks of an episode must be numbered from 0 without gaps")
    starts = np.flatnonzero(is_start)
    last_tick = np.diff(starts, append=len(t)) - 1
    ticks = np.arange(last_tick.max() + 1)[:, None]
    return starts + np.minimum(ticks, last_tick), ticks < last_tick


def _log_returns(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return np.log(np.where(np.minimum(previous, current) > 0, current / previous, 1.0))


def _init_trace(
    market: Arrays,
    agents: int,
    states: Mapping[int, Sequence[MarketState]],
    latency: int,
) -> Arrays:
    """Initialise a trace indexed by tick, agent and episode (lane).

    The `window_*`, `queued_*` and `held_*` arrays have leading entries for the state before the first tick.
    """
    num_ticks, *batch_shape = shape = (len(market["t"]), agents, market["t"].shape[1])
    mids = np.zeros((PRICE_WINDOW - 1 + num_ticks, *batch_shape))
    queue = np.zeros((len(Action._fields), latency + 1 + num_ticks, *batch_shape))
    trace = defaultdict(
        lambda: np.zeros(shape), window_mid=mids, mid=mids[PRICE_WINDOW - 1 :]
    )
    trace["mid"][:] = market["midprice"][:, None]
    trace["spread"] = np.broadcast_to(market["spread"][:, None], shape)
    opening = np.zeros((len(ACCOUNT_COLUMNS) + 1, *batch_shape))
    for lane, agent_states in states.items():
        for agent_index, state in enumerate(agent_states):
            opening[:, agent_index, lane] = state[: len(opening)]
            mids[PRICE_WINDOW - len(state.mids) : PRICE_WINDOW, agent_index, lane] = (
                state.mids
            )
            queue[
                :, latency + 1 - len(state.queue) : latency + 1, agent_index, lane
            ] = np.transpose(state.queue)
    trace["window_return"] = np.zeros_like(mids)
    trace["window_return"][1:PRICE_WINDOW] = _log_returns(
        mids[: PRICE_WINDOW - 1], mids[1:PRICE_WINDOW]
    )
    for name, queued in zip(Action._fields, queue):
        trace[f"queued_{name}"], trace[name] = queued, queued[latency + 1 :]
    for name, values in zip(ACCOUNT_COLUMNS, opening):
        trace[f"held_{name}"] = balances = np.zeros((1 + num_ticks, *batch_shape))
        balances[0], trace[name] = values, balances[1:]
    trace.update(
        {
            f"opening_{name}": values
            for name, values in zip(MarketState._fields, opening)
        }
    )
    return trace


def _simulate_episodes(
    trace: Arrays,
    market: Arrays,
    has_successor: np.ndarray,
    agents: Sequence[Agent],
    settings: MarketSettings,
    wanted: Callable[[np.ndarray], np.ndarray] | None,
) -> np.ndarray:
    """Simulate all episodes in lockstep, updating the trace in place. Return a mask of the executed steps.

    An action only affects its agent's state `latency + 2` ticks later. A block of that many ticks thus depends only on
    actions already queued, so balances are updated and agents are called once per block.
    """
    active = np.zeros(trace["mid"].shape, bool)
    step_counts = np.zeros(trace["mid"].shape[1:], int)
    active[0], block_size = (trace["opening_stopped"] == 0) & has_successor[
        0
    ], settings.latency + 2
    for draw in FILL_DRAW_COLUMNS:
        market[draw][market["t"] <= settings.latency] = np.inf
    _record_observations(0, market["t"][0], trace, settings)

    for start in range(0, len(active), block_size):
        ticks = slice(start, min(start + block_size, len(active)))
        steps = slice(max(start - 1, 0), ticks.stop - 1)
        next_ticks = slice(max(start, 1), ticks.stop)
        _execute_actions(steps, trace, market, settings)
        is_trading = (
            active[steps.start] & wanted(step_counts)
            if wanted and start
            else active[steps.start]
        )
        can_continue = (trace["stopped"][steps] == 0) & has_successor[next_ticks, None]
        active[next_ticks] = is_trading & np.logical_and.accumulate(can_continue)
        if not active[start].any():
            break
        for agent_index, agent in enumerate(agents):
            lanes, offsets = active[ticks, agent_index].T.nonzero()
            if len(lanes):
                _record_actions(
                    agent,
                    (start + offsets, agent_index, lanes),
                    trace,
                    market,
                    settings,
                )
        if wanted:
            step_counts += active[ticks].sum(axis=0)

    trace["done"] = ~np.roll(active, -1, axis=0)
    return active


def _record_actions(
    agent: Agent,
    indices: tuple,
    trace: Arrays,
    market: Arrays,
    settings: MarketSettings,
) -> None:
    """Record the agent's actions at the given trace indices, which are ordered by episode."""
    t, _, lanes = indices
    state = State(
        **{name: trace[name][indices] for name in OBSERVATION_COLUMNS},
        inventory=trace["held_inventory"][indices],
        pnl=trace["held_pnl"][indices],
        elapsed=market["t"][t, lanes] / settings.episode_length,
        noise=(
            Action(*(market[name][t, lanes] for name in NOISE_COLUMNS))
            if NOISE_COLUMNS[0] in market
            else None
        ),
        lane=lanes,
    )
    for name, values in zip(Action._fields, agent(state)):
        trace[name][indices] = values


def _record_observations(
    t: int, age: np.ndarray, trace: Arrays, settings: MarketSettings
) -> None:
    """Record the return and volatility at `t`, which depend on the price impact of earlier fills.

    `age` is the number of elapsed ticks in each episode. It only matters until all rolling windows are full.
    """
    mids = trace["window_mid"][t : t + PRICE_WINDOW]
    returns = trace["window_return"][t + 1 : t + PRICE_WINDOW]
    returns[-1] = _log_returns(mids[-2], mids[-1])
    mid_return, valid_mask, count, scale = (
        mids[-1] / mids[-2] - 1,
        None,
        len(returns),
        ANNUALISATION_FACTOR,
    )
    if t < len(returns):
        valid_mask, count = np.arange(len(returns), 0, -1)[
            :, None, None
        ] <= age, age.clip(1, len(returns))
        mid_return = np.where(age > 0, mid_return, 0.0)
        scale = ANNUALISATION_FACTOR * (age + 1 >= MIN_WARMUP_PRICES)

    def stddev(values: np.ndarray) -> np.ndarray:
        deviations = values - values.sum(axis=0) / count
        if valid_mask is not None:
            deviations *= valid_mask
        return np.sqrt((deviations * deviations).sum(axis=0) / count)

    trace["mid_return"][t], trace["vol"][t] = mid_return, scale * stddev(returns)
    if settings.feature_set == "market":
        price_diffs = np.diff(mids, axis=0)
        trace["diff_vol"][t] = stddev(
            price_diffs if valid_mask is None else price_diffs * valid_mask
        )


def _execute_actions(
    steps: slice, trace: Arrays, market: Arrays, settings: MarketSettings
) -> None:
    """Execute the actions that reach the market during `steps`, recording the fills and balances after each step."""
    distances = quotes.distance(
        np.array([trace[f"queued_{side}_off"][steps] for side in SIDES])
    )
    fills = _simulate_fills(steps, distances, trace, market, settings)
    quantity = quotes.quantity(trace["queued_size_idx"][steps])
    net_qty = 0.0
    net_cost = 0.0
    for (side, sign), distance, filled in zip(SIDES.items(), distances, fills):
        price = quotes.quote_price(
            sign, trace["mid"][steps], market["spread"][steps, None], distance
        )
        if settings.slippage:
            price -= (
                sign
                * settings.slippage
                * trace["vol"][steps]
                * market[f"{side}_slip"][steps, None]
            )
        trace[f"filled_{side}"][steps], trace[f"{side}_price"][steps] = filled, price
        fill_qty = quantity * filled
        net_qty = net_qty + sign * fill_qty
        net_cost = net_cost + (sign + settings.fee_rate) * fill_qty * price
    for name, change in (("inventory", net_qty), ("cash", -net_cost)):
        trace[name][steps], balances = (
            change,
            trace[f"held_{name}"][steps.start : steps.stop + 1],
        )
        balances[:] = balances.cumsum(axis=0)
    inventory = trace["inventory"][steps]
    trace["pnl"][steps] = pnl = (
        trace["cash"][steps] + inventory * trace["mid"][1:][steps]
    )
    trace["stopped"][steps] = settings.limits.breached(inventory, pnl)


def _simulate_fills(
    steps: slice,
    distances: np.ndarray,
    trace: Arrays,
    market: Arrays,
    settings: MarketSettings,
) -> np.ndarray:
    """Return a fill mask by side and step, and record the observations for the tick after each step.

    A fill shifts the next midprice, and thus the next fill probability. If both sides fill, the ask sets the shift.
    """
    draws = np.array([market[name][steps, None] for name in FILL_DRAW_COLUMNS])
    fills = np.empty(distances.shape, bool)
    impact = settings.adverse_shift * quotes.proximity(distances)
    vol = np.empty((len(SIDES), *distances.shape[2:]))
    for step, t in enumerate(range(steps.start, steps.stop)):
        vol[:] = trace["vol"][t]
        fills[:, step] = draws[:, step] < settings.fill_model(distances[:, step], vol)
        if settings.adverse_shift:
            bid, ask = (0, step), (1, step)
            trace["mid"][t + 1] += np.where(
                fills[ask], impact[ask], np.where(fills[bid], -impact[bid], 0.0)
            )
        _record_observations(t + 1, market["t"][t + 1], trace, settings)
    return fills


def _derive_column(column: str, trace: Arrays, settings: MarketSettings) -> np.ndarray:
    """Return a trace column. Columns that no later step depends on are computed on demand."""
    match column.split("_"):
        case ["exec", side]:
            return np.where(trace[f"filled_{side}"], trace[f"{side}_price"], np.nan)
        case ["qty"]:
            return quotes.quantity(trace["queued_size_idx"][: len(trace["mid"])])
        case ["reward"]:
            return settings.reward(
                **{
                    name: _derive_column(name, trace, settings)
                    for name in settings.reward.inputs
                }
            )
        case ["traded", "value"]:
            fill_qty = _derive_column("qty", trace, settings) * (
                trace["filled_bid"] + trace["filled_ask"]
            )
            return fill_qty * _derive_column("mid_after", trace, settings)
        case ["spread", "captured"]:
            mid = _derive_column("mid_after", trace, settings)
            edges = [
                trace[f"filled_{side}"] * sign * (mid - trace[f"{side}_price"])
                for side, sign in SIDES.items()
            ]
            return _derive_column("qty", trace, settings) * sum(edges)
        case [name, "change"]:
            return np.diff(trace[name], axis=0, prepend=trace[f"opening_{name}"][None])
        case [name, "before"]:
            return np.insert(trace[name][:-1], 0, trace[f"opening_{name}"], axis=0)
        case [name, "after"]:
            return np.roll(trace[name], -1, axis=0)
        case [name, "fall"]:
            return np.maximum.accumulate(trace[name]) - trace[name]
    return trace[column]
