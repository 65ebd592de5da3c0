"""Streaming ingestion and rolling volatility for quote ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelab.functions.values import is_positive
from quotelab.functions.volatility import PRICE_WINDOW
from quotelab.operators.feeds import validated_ticks
from quotelab.operators.ticks import realized_volatility
from quotelab.session import cached
from quotelab.sources import intake, schemas
from quotelab.sources.store import Draft, Store
from quotelab.streaming.ordering import (
    Backlog,
    with_feed_columns,
    held,
    process_in_event_order,
    last_ticks,
)
from quotelab.streaming.runner import (
    LATE_AFTER_SECONDS,
    TriggerSettings,
    commit_batches,
)

ESTIMATE_COLUMNS = ["tick_id", "symbol", "ts", "prices", "realized_vol"]


def stream_ticks(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Ingest quote files into `ticks` and `quarantine`, deduplicating by tick ID regardless of arrival order."""

    def load_batch(batch_df: DataFrame, draft: Draft) -> None:
        intake.load_validated(validated_ticks(batch_df), draft, "ticks", "tick_id")

    ticks = pace.read(spark, source, schemas.QUOTE_TICKS).select(
        "tick_id", "symbol", "ts", "midprice", "spread"
    )
    return commit_batches(ticks, output, load_batch, pace)


def read_ingested_ticks(spark: SparkSession, output: str) -> DataFrame:
    """Read all ticks ingested by `stream_ticks`, including quarantined ones."""
    return intake.read_validated(Store(spark, output), "ticks")


def stream_volatility(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    late_after: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Append each tick's rolling volatility to `estimates` once no earlier tick can still arrive on time.

    On-time ticks from a late-arriving file are included too, and the estimates after them are recomputed and upserted.
    """

    def write_final_estimates(backlog: Backlog, draft: Draft) -> None:
        is_final = F.col("ts_us") < backlog.horizon.now
        with cached(
            realized_volatility(backlog.rows("ticks").distinct()).drop(
                "warm_vol", "diff_vol"
            )
        ) as estimates:
            newly_finalized = estimates.where(
                is_final & (F.col("ts_us") >= backlog.horizon.before)
            ).select(*ESTIMATE_COLUMNS)
            if backlog.is_rewound:
                draft.upsert("estimates", newly_finalized, ["tick_id"])
            else:
                draft.append("estimates", newly_finalized)
            history = last_ticks(estimates.where(is_final), PRICE_WINDOW - 1)
            backlog.keep("ticks", estimates.where(~is_final).union(history))

    ticks = pace.read(spark, source, schemas.QUOTE_TICKS).where(is_positive("midprice"))
    feed = with_feed_columns(
        ticks.select("tick_id", "symbol", "ts", "received_at", "midprice"),
        "ticks",
        "tick_id",
    )
    return commit_batches(
        feed,
        output,
        process_in_event_order(["ticks"], late_after, write_final_estimates),
        pace,
    )


def read_volatility(spark: SparkSession, output: str) -> DataFrame:
    """Read the final estimates, plus provisional ones for the latest ticks that an earlier tick could still change."""
    store = Store(spark, output)
    provisional = store.read(held("ticks")).where(
        F.col("ts_us") >= store.notes["horizons"]["ticks"]
    )
    return store.read("estimates").union(provisional.select(*ESTIMATE_COLUMNS))
