"""Paper trading on the live tick stream. Agents' positions and pending orders persist across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelab.functions.values import is_positive
from quotelab.operators.live_trading import (
    CHECKPOINT_SCHEMA,
    TICK_COLUMNS,
    extract_checkpoints,
    extract_steps,
    trade_micro_batch,
)
from quotelab.plans.backtests.agents import POLICY_AGENT, RULE_AGENTS, build_agents
from quotelab.session import cached, create_small_df
from quotelab.settings import REPLAY, MarketSettings, settings_to_json
from quotelab.sources import schemas
from quotelab.sources.store import Draft, Store
from quotelab.streaming.ordering import (
    Backlog,
    with_feed_columns,
    process_in_event_order,
)
from quotelab.streaming.runner import (
    LATE_AFTER_SECONDS,
    TriggerSettings,
    commit_batches,
)


def stream_paper_trades(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    agents: Sequence[str] = (*RULE_AGENTS, POLICY_AGENT),
    checkpoints: str | None = None,
    policy_id: int | None = None,
    settings: MarketSettings = REPLAY,
    seed: int = 42,
    late_after: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Trade live ticks in event-time order, appending finalised steps to `steps` without waiting for the episode to end.

    The steps match a backtest on the same ticks. PPO uses the saved policy `policy_id`, which defaults to the latest.
    `desks` stores each symbol's positions, price window and pending actions. `preview` stores provisional steps for
    ticks that the watermark hasn't passed yet. Ticks that arrive too late to be traded go to `late`.
    """
    trading_agents = build_agents(spark, agents, settings, checkpoints, policy_id)
    config_json = settings_to_json([settings, seed])
    if not trading_agents:
        raise ValueError("there is no agent to trade")
    if Store(spark, output).notes.get("rules", config_json) != config_json:
        raise ValueError(
            f"the episodes in {output} were begun under other settings or another seed"
        )

    def process_backlog(backlog: Backlog, draft: Draft) -> None:
        draft.notes["rules"] = config_json
        is_final = F.col("ts_us") < backlog.horizon.now
        state_df = create_small_df(draft.spark, [], CHECKPOINT_SCHEMA)
        with cached(backlog.rows("ticks").distinct()) as ticks:
            if "desks" in draft:
                state_df = draft.read("desks").join(
                    ticks.select("symbol").distinct(), "symbol", "left_semi"
                )
            flagged_ticks = ticks.select(*TICK_COLUMNS, is_final.alias("is_settled"))
            with cached(
                trade_micro_batch(
                    flagged_ticks, state_df, trading_agents, settings, seed
                )
            ) as batch_result:
                draft.append("steps", extract_steps(batch_result, final=True))
                draft.replace("preview", extract_steps(batch_result, final=False))
                draft.upsert("desks", extract_checkpoints(batch_result), ["symbol"])
            backlog.keep("ticks", ticks.where(~is_final))

    valid_ticks = pace.read(spark, source, schemas.QUOTE_TICKS).where(
        is_positive("midprice", "spread")
    )
    tick_feed = with_feed_columns(
        valid_ticks.select(*TICK_COLUMNS, "received_at"), "ticks", "tick_id"
    )
    return commit_batches(
        tick_feed,
        output,
        process_in_event_order(["ticks"], late_after, process_backlog, rewinds=False),
        pace,
    )


def read_paper_steps(spark: SparkSession, output: str) -> DataFrame:
    """Read the final steps plus the provisional ones, which may change if an earlier tick arrives."""
    store = Store(spark, output)
    return store.read("steps").union(store.read("preview"))
