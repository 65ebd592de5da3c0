"""Streaming jobs that track order executions and alert when fills breach position limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelab.functions.rewards import RiskLimits
from quotelab.functions.values import is_positive
from quotelab.operators.joins import lookup
from quotelab.operators.orders import (
    FEE_RATE,
    POSITION_KEY,
    with_running_positions,
    execute_after_latency,
    get_valid_fills,
)
from quotelab.session import cached
from quotelab.settings import REPLAY
from quotelab.sources import schemas
from quotelab.sources.store import Draft
from quotelab.streaming.ordering import (
    MIN_TIMESTAMP_US,
    Backlog,
    with_feed_columns,
    process_in_event_order,
    last_ticks,
)
from quotelab.streaming.runner import (
    LATE_AFTER_SECONDS,
    TriggerSettings,
    commit_batches,
    with_deduplication,
)

STATUS_COLUMNS = [
    "order_id",
    "symbol",
    "status",
    "exec_tick_id",
    "exec_ts",
    "quote_price",
]


def stream_order_executions(
    spark: SparkSession,
    orders: str,
    ticks: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    late_after: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Upsert each order's latest status into `orders`: pending, or executed at the tick where it reached the market.

    While one feed is idle, the other's buffered rows are neither read nor rewritten.
    """

    def process_backlog(backlog: Backlog, draft: Draft) -> None:
        pending_orders = affected_orders = backlog.new("orders")
        start_us = backlog.earliest.get("orders")
        if has_new_ticks := "ticks" in backlog.earliest:
            pending_orders = backlog.rows("orders")
            updated_symbols = backlog.new("ticks").select("symbol").distinct()
            affected_orders = lookup(
                pending_orders, updated_symbols, ["symbol"], ["row_id"]
            ).unionByName(affected_orders)
            start_us = affected_orders.agg(F.min("ts_us")).first()[0]
        recent_ticks = backlog.rows(
            "ticks", -MIN_TIMESTAMP_US if start_us is None else start_us
        )
        candidate_ticks = recent_ticks.select(
            "tick_id", "symbol", "ts", "midprice", "spread"
        ).distinct()
        with cached(
            execute_after_latency(affected_orders.distinct(), candidate_ticks)
        ) as executions:
            draft.upsert("orders", executions.select(*STATUS_COLUMNS), ["order_id"])
            if has_new_ticks:
                finalised_ids = executions.where(
                    F.unix_micros("exec_ts") < backlog.horizons["ticks"].now
                ).select("order_id")
                backlog.keep(
                    "orders",
                    pending_orders.join(
                        finalised_ids, "order_id", "left_anti"
                    ).distinct(),
                )
        if backlog.horizon.has_moved:
            # An order that isn't final has at most one tick between it and the watermark: its symbol's last final tick.
            buffered_ticks = backlog.rows("ticks").distinct()
            is_final = F.col("ts_us") < backlog.horizon.now
            backlog.keep(
                "ticks",
                buffered_ticks.where(~is_final).union(
                    last_ticks(buffered_ticks.where(is_final), 1)
                ),
            )

    common_cols = ["symbol", "ts", "received_at"]
    order_events = pace.read(spark, orders, schemas.ORDER_EVENTS).select(
        "order_id", *common_cols, "side", "distance"
    )
    valid_ticks = pace.read(spark, ticks, schemas.QUOTE_TICKS).where(
        is_positive("midprice", "spread")
    )
    events = with_feed_columns(order_events, "orders", "order_id").unionByName(
        with_feed_columns(
            valid_ticks.select("tick_id", *common_cols, "midprice", "spread"),
            "ticks",
            "tick_id",
        ),
        allowMissingColumns=True,
    )
    return commit_batches(
        events,
        output,
        process_in_event_order(["orders", "ticks"], late_after, process_backlog),
        pace,
    )


def stream_position_alerts(
    spark: SparkSession,
    orders: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    limits: RiskLimits = REPLAY.limits,
    fee_rate: float = FEE_RATE,
) -> StreamingQuery:
    """Apply fills to `positions` in arrival order, and append to `alerts` on each new risk limit breach.

    Fills from an out-of-order file are applied when that file is processed.
    """
    fill_cols = ["order_id", *POSITION_KEY, "received_at"]

    def apply_fills(batch: DataFrame, draft: Draft) -> None:
        entries = get_valid_fills(batch, "received_at", fee_rate).selectExpr(
            *fill_cols, "fill_price AS mark", "bought", "cash_flow", "true AS is_new"
        )
        if "positions" in draft:
            # Add each affected position as an opening balance that sorts before all new fills.
            stored_positions = draft.read("positions").join(
                entries.select(*POSITION_KEY).distinct(), POSITION_KEY, "left_semi"
            )
            opening_balances = stored_positions.withColumn(
                "received_at", F.timestamp_micros(F.lit(MIN_TIMESTAMP_US))
            )
            entries = entries.union(
                opening_balances.selectExpr(
                    *fill_cols, "mark", "inventory", "cash", "false"
                )
            )
        with cached(with_running_positions(entries, "received_at")) as ledger:
            current = (F.col("inventory"), F.col("pnl"))
            previous = (F.col("inventory_before"), F.col("pnl_before"))
            new_breaches = ledger.where(
                F.col("is_new")
                & limits.breached(*current)
                & ~limits.breached(*previous)
            )
            draft.append(
                "alerts",
                new_breaches.select(
                    *fill_cols, limits.reason(*current).alias("reason"), *current
                ),
            )
            latest_entry = F.max_by(
                F.struct(*fill_cols, "mark", "inventory", "cash"),
                F.struct("received_at", "order_id"),
            )
            positions = (
                ledger.groupBy(*POSITION_KEY)
                .agg(latest_entry.alias("last"))
                .select("last.*")
            )
            draft.upsert("positions", positions, POSITION_KEY)

    filled_orders = pace.read(spark, orders, schemas.ORDER_EVENTS).where("filled")
    return commit_batches(
        filled_orders,
        output,
        with_deduplication("order_id", F.unix_micros("received_at"), apply_fills),
        pace,
    )
