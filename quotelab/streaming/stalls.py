"""Streaming stall alerts for symbols that stop ticking, triggered by event-time timeouts instead of by the next tick.

Each task first pre-aggregates its ticks into bursts: sessions of ticks with no stall between them. Only bursts reach
the keyed state, so a hot symbol sends no more rows to its task than a low-volume one. The state holds the few bursts
that a tick could still extend, and a timeout that fires once the watermark confirms that none did.
"""

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotelab.functions.clock import MILLISECOND, SECOND
from quotelab.operators.gaps import SILENT_AFTER_SECONDS
from quotelab.operators.series import Series, running_max, upcoming
from quotelab.session import materialize
from quotelab.sources import schemas
from quotelab.sources.folders import Folder
from quotelab.streaming.runner import LATE_AFTER_SECONDS, TriggerSettings

BURST_SCHEMA = "symbol string, first_us bigint, last_us bigint, last_tick_id bigint"
EVENT_SCHEMA = f"{BURST_SCHEMA}, event string, resumed_us bigint"
STATE_SCHEMA = "bursts array<array<bigint>>, alerted array<bigint>, is_silent boolean"


class Burst(NamedTuple):
    first_us: int
    last_us: int
    last_tick_id: int


def _extract_bursts(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bursts of each batch, plus one row with a null symbol that holds the latest arrival time.

    Only that row advances the watermark. Bursts have a null `clock`, so Spark never drops them as late data.
    """
    for batch in batches:
        ticks = batch.sort_by(
            [(name, "ascending") for name in ("symbol", "ts_us", "tick_id")]
        )
        symbol_codes = ticks["symbol"].dictionary_encode().indices.to_numpy()
        timestamps = ticks["ts_us"].to_numpy()
        is_burst_end = np.r_[
            (np.diff(symbol_codes) != 0) | (np.diff(timestamps) > gap), True
        ]
        end_ticks = ticks.filter(is_burst_end)
        columns = [
            end_ticks["symbol"],
            timestamps[np.roll(is_burst_end, 1)],
            end_ticks["ts_us"],
            end_ticks["tick_id"],
        ]
        bursts = pa.record_batch(
            [*columns, pa.nulls(len(end_ticks), pa.int64())],
            ["symbol", *Burst._fields, "clock"],
        )
        yield bursts
        yield pa.RecordBatch.from_pylist(
            [{"clock": ticks["received_us"].to_numpy().max()}], bursts.schema
        )


def _merge_bursts(bursts: Iterable[Burst], gap: int) -> list[Burst]:
    merged = []
    for burst in sorted(bursts):
        if merged and burst.first_us - merged[-1].last_us <= gap:
            merged[-1] = Burst(merged[-1].first_us, *max(merged[-1][1:], burst[1:]))
        else:
            merged.append(burst)
    return merged


def _update_stall_state(
    key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    """Merge a symbol's new bursts (none on a timeout) into its state and emit the events finalized by the watermark."""
    if key == (None,):
        return
    new_bursts = [
        Burst(*row)
        for pdf in pdf_iter
        for row in pdf[list(Burst._fields)].to_numpy().tolist()
    ]
    stored_bursts, last_alerted, is_stalled = state.getOption or ([], None, False)
    last_alerted, watermark_us, events = (
        last_alerted and Burst(*last_alerted),
        state.getCurrentWatermarkMs() * MILLISECOND,
        [],
    )
    if last_alerted:
        events += [
            (*burst, "overtaken", None)
            for burst in new_bursts
            if burst.first_us <= last_alerted.last_us + gap
        ]
        new_bursts = [
            burst for burst in new_bursts if burst.last_us > last_alerted.last_us
        ]
    bursts = _merge_bursts([*map(Burst._make, stored_bursts), *new_bursts], gap)

    while (
        bursts
        and (
            deadline_us := bursts[0].first_us if is_stalled else bursts[0].last_us + gap
        )
        < watermark_us
    ):
        if is_stalled:
            events.append(
                (
                    *last_alerted,
                    "resumed",
                    max(bursts[0].first_us, last_alerted.last_us),
                )
            )
        else:
            events.append((*(last_alerted := bursts.pop(0)), "stalled", None))
        is_stalled = not is_stalled
    state.update(
        (list(map(list, bursts)), last_alerted and list(last_alerted), is_stalled)
    )
    if bursts:
        state.setTimeoutTimestamp(max(deadline_us // MILLISECOND, 1))
    if events:
        yield pd.DataFrame([(*key, *event) for event in events], dtype=object).set_axis(
            ["symbol", *Burst._fields, "event", "resumed_us"], axis=1
        )


def stream_stall_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    silent_after: int = SILENT_AFTER_SECONDS,
    late_after: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Append each symbol's `stalled` and `resumed` events to the Parquet table `events`.

    A stall is more than `silent_after` seconds without a tick. It is reported exactly once, when the watermark, which
    ticks of any symbol advance, shows that no on-time tick can still fill the gap. Late ticks are dropped. On-time
    ticks from a file picked up after the alert are recorded as `overtaken`; `read_stalls` uses them to correct stalls.
    """
    ticks = pace.read(spark, source, schemas.QUOTE_TICKS).selectExpr(
        "symbol",
        "tick_id",
        "unix_micros(ts) AS ts_us",
        "unix_micros(received_at) AS received_us",
    )
    gap = silent_after * SECOND
    on_time_ticks = ticks.where(f"received_us - ts_us <= {late_after * SECOND}")
    events = (
        on_time_ticks.mapInArrow(
            functools.partial(_extract_bursts, gap=gap), f"{BURST_SCHEMA}, clock bigint"
        )
        .withColumn("clock", F.timestamp_micros("clock"))
        .withWatermark("clock", f"{late_after} seconds")
        .groupBy("symbol")
        .applyInPandasWithState(
            lambda key, pdf_iter, state: _update_stall_state(key, pdf_iter, state, gap),
            EVENT_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return pace.start(
        spark,
        events.writeStream.option("path", f"{output}/events"),
        f"{output}/_checkpoint",
    )


def read_stall_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events emitted so far. Each identifies the burst before a stall by its time range and last tick ID."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{output}/events")


def read_open_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts in the state store, which the watermark has not closed yet."""
    if not Folder(spark, output).matching("_checkpoint/commits/[0-9]*"):
        return spark.createDataFrame([], BURST_SCHEMA)
    state = spark.read.format("statestore").load(f"{output}/_checkpoint")
    bursts = state.selectExpr("key.symbol", "explode(value.groupState.bursts) AS burst")
    return bursts.select(
        "symbol",
        *[F.col("burst")[i].alias(name) for i, name in enumerate(Burst._fields)],
    )


def read_stalls(
    spark: SparkSession, output: str, silent_after: int = SILENT_AFTER_SECONDS
) -> DataFrame:
    """Return one row per stall, `resumed` or `open`, including provisional ones an on-time tick could still fill."""
    gap = silent_after * SECOND
    open_bursts = read_open_bursts(spark, output)
    reported_bursts = (
        read_stall_events(spark, output)
        .where("event != 'resumed'")
        .select(*open_bursts.columns)
    )
    bursts = materialize(reported_bursts.union(open_bursts), "bursts")
    latest_us = F.lit(bursts.agg(F.max("last_us")).first()[0])
    window_exprs = {
        "heard": running_max("struct(last_us, last_tick_id)"),
        "next_us": upcoming("first_us", own_row=False),
    }
    return (
        Series(["symbol"], Burst._fields)
        .scan(bursts.distinct(), **window_exprs)
        .where(F.coalesce("next_us", latest_us) - F.col("heard.last_us") > gap)
        .selectExpr(
            "symbol",
            "timestamp_micros(heard.last_us) AS last_ts",
            "heard.last_tick_id",
            f"timestamp_micros(heard.last_us + {gap}) AS alert_ts",
            "timestamp_micros(next_us) AS resumed_ts",
            "next_us - heard.last_us AS silent_us",
            "if(next_us IS NULL, 'open', 'resumed') AS status",
        )
    )
