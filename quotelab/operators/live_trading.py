"""Trade a tick series in micro-batches, producing the same steps as a backtest of the full series.

A symbol's checkpoint holds the tick at which trading paused, that tick's `position` in the series and the `states` of
all agents. A micro-batch resumes the checkpointed episode and then runs any later ones. Episodes are independent, so a
symbol with a large backlog is distributed across all tasks.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quotes
from quotelab.functions.quotes import SIDES, Action, Agent
from quotelab.operators.backtest import (
    MARKET_STATE_SCHEMA,
    STATE_INPUTS,
    STEP_TYPES,
    STEPS_IN_MEMORY,
    MarketState,
    step_draws,
    trade_episodes,
)
from quotelab.operators.batches import rebatch_by_group
from quotelab.operators.feeds import TICKS
from quotelab.operators.series import POSITION, running_sum, upcoming
from quotelab.session import arrow_schema, fan_out
from quotelab.settings import MarketSettings

TICK_SCHEMA = (
    "symbol string, tick_id bigint, ts timestamp, midprice double, spread double"
)
TICK_COLUMNS = ["symbol", "tick_id", "ts", "midprice", "spread"]
AGENT_STATES_TYPE = f"map<string, struct<{MARKET_STATE_SCHEMA}>>"
CHECKPOINT_SCHEMA = f"{TICK_SCHEMA}, {POSITION} bigint, states {AGENT_STATES_TYPE}"
TRACE_COLUMNS = [
    *Action._fields,
    "filled_bid",
    "filled_ask",
    "inventory",
    "cash",
    "pnl",
    "stopped",
]


def _assign_episodes(
    ticks: DataFrame, checkpoints: DataFrame, settings: MarketSettings
) -> DataFrame:
    """Assign ticks to episodes. Warm-up ticks are dropped, but one to checkpoint is kept as an episode with no steps."""
    scan_specs = {
        POSITION: running_sum(f"coalesce({POSITION} + 1, 1)"),
        "is_final": upcoming("is_settled", own_row=False),
    }
    combined_df = ticks.unionByName(
        checkpoints.withColumn("is_settled", F.lit(True)), allowMissingColumns=True
    )
    offset_expr = f"({POSITION} - {settings.warmup})"
    return (
        TICKS.scan(combined_df, **scan_specs)
        .withColumn(POSITION, F.col(POSITION) - 1)
        .fillna(False, ["is_final"])
        .selectExpr(
            "*",
            "is_settled AND NOT is_final AS pauses",
            f"if({offset_expr} < 0, -1, {offset_expr} div {settings.episode_length}) AS episode",
            f"int(greatest({offset_expr}, 0) % {settings.episode_length}) AS t",
        )
        .where("episode >= 0 OR pauses")
    )


def _get_initial_states(
    table: pa.Table, start_rows: np.ndarray, names: Sequence[str]
) -> dict[int, list[MarketState]]:
    """Return agent states where episodes start or resume. On resume, agents missing from the checkpoint are stopped."""
    states = {}
    for row, record in zip(
        start_rows, table.select(["t", "states"]).take(start_rows).to_pylist()
    ):
        saved_states = (
            dict(record["states"]) if record["t"] else dict.fromkeys(names, {})
        )
        states[row] = [
            MarketState(**saved_states.get(name, {"stopped": True})) for name in names
        ]
    return states


def _simulate_trading(
    table: pa.Table,
    input_cols: Sequence[str],
    agents: Mapping[str, Agent],
    settings: MarketSettings,
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield (row indices, new columns) pairs: first for each agent's steps, then for the states to checkpoint."""
    start_rows = np.flatnonzero(table["since_start"].to_numpy() == 0)
    pause_rows = np.flatnonzero(table["pauses"].to_numpy())
    states = _get_initial_states(table, start_rows, list(agents))
    ticks = {name: table[name].to_numpy() for name in input_cols}
    traces = trade_episodes(
        ticks,
        list(agents.values()),
        settings,
        [*TRACE_COLUMNS, *STATE_INPUTS],
        states=states,
    )
    checkpoints = [{} for _ in pause_rows]
    for agent_idx, (name, (rows, trace)) in enumerate(zip(agents, traces)):
        yield rows, {
            "agent": pa.repeat(name, len(rows)),
            **{key: pa.array(trace[key]) for key in (*TRACE_COLUMNS, "mid")},
        }
        for checkpoint, pause, start in zip(
            checkpoints,
            pause_rows,
            start_rows[np.searchsorted(start_rows, pause_rows, "right") - 1],
        ):
            step_slice = slice(*np.searchsorted(rows, [start, pause]))
            steps = {key: trace[key][step_slice] for key in STATE_INPUTS}
            checkpoint[name] = (
                states[start][agent_idx].after(steps, settings.latency)._asdict()
            )
    yield pause_rows, {"states": pa.array(checkpoints, table["states"].type)}


def trade_micro_batch(
    ticks: DataFrame,
    checkpoints: DataFrame,
    agents: Mapping[str, Agent],
    settings: MarketSettings,
    seed: int,
) -> DataFrame:
    """Simulate trading on deduplicated, tradable ticks that follow each symbol's checkpoint.

    A tick `is_settled` once no earlier tick can still arrive. Each symbol is checkpointed at its last settled tick, and
    the steps from that tick onward are provisional. Read the result with `extract_steps` and `extract_checkpoints`.
    """
    passthrough_ddl = (
        f"{TICK_SCHEMA}, {POSITION} bigint, episode bigint, t int, is_final boolean"
    )
    trace_ddl = ", ".join(
        f"{name} {STEP_TYPES[name].simpleString()}" for name in (*TRACE_COLUMNS, "mid")
    )
    output_ddl = (
        f"{passthrough_ddl}, agent string, {trace_ddl}, states {AGENT_STATES_TYPE}"
    )
    schema = arrow_schema(output_ddl)
    passthrough_cols = arrow_schema(passthrough_ddl).names
    draw_cols = step_draws(["symbol"], agents.values(), settings, seed)
    input_cols = ["t", "midprice", "spread", *draw_cols]
    episodes_per_batch = max(
        1, STEPS_IN_MEMORY // (len(agents) * settings.episode_length)
    )

    def trade_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "since_start", episodes_per_batch):
            for rows, new_cols in _simulate_trading(
                table, input_cols, agents, settings
            ):
                arrays = {
                    name: table[name].take(rows) for name in passthrough_cols
                } | new_cols
                columns = [
                    arrays.get(field.name, pa.nulls(len(rows), field.type)).cast(
                        field.type
                    )
                    for field in schema
                ]
                yield from pa.table(columns, schema=schema).to_batches()

    episode_ticks = _assign_episodes(ticks, checkpoints, settings).withColumn(
        "since_start", F.expr("if(states IS NULL, t, 0)")
    )
    sorted_ticks = fan_out(episode_ticks, "symbol", "episode").sortWithinPartitions(
        "symbol", "episode", "t"
    )
    return sorted_ticks.withColumns(draw_cols).mapInArrow(trade_partition, output_ddl)


def extract_steps(batch_df: DataFrame, final: bool) -> DataFrame:
    """Return the final or provisional steps, each with the tick the agent observed and the prices it quoted."""
    prices = []
    for side, sign in SIDES.items():
        distance = quotes.distance(F.col(f"{side}_off"))
        prices.append(
            quotes.quote_price(sign, F.col("mid"), F.col("spread"), distance).alias(
                f"{side}_quote"
            )
        )
    steps = batch_df.where(F.col("agent").isNotNull() & (F.col("is_final") == final))
    outcome_cols = TRACE_COLUMNS[len(Action._fields) :]
    return steps.select(
        "agent",
        "symbol",
        "episode",
        "t",
        "tick_id",
        "ts",
        *Action._fields,
        *prices,
        *outcome_cols,
    )


def extract_checkpoints(batch_df: DataFrame) -> DataFrame:
    return batch_df.where("states IS NOT NULL").select(
        *TICK_COLUMNS, POSITION, "states"
    )
