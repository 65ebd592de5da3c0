"""Event-time processing for out-of-order streams.

Keyed state would send all rows of a skewed symbol through one task. Instead, rows that later data could still
affect are buffered in the output directory and unioned with the next micro-batch. They can then be processed by
the batch operators, which partition long series.

Files can be discovered out of order. Their rows were received on time and must still be included, so every batch is
appended to a journal, along with periodic snapshots of the buffered rows. When such rows fall behind the watermark,
the job rewinds to the last snapshot before them and reprocesses everything since then as one batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.clock import MINUTE, SECOND
from quotelab.sources.store import Draft
from quotelab.streaming.runner import BatchHandler

LATE = "late"
JOURNAL = "journal"
MIN_TIMESTAMP_US = -(2**60)
SNAPSHOT_EVERY = 15 * MINUTE


def held(feed: str) -> str:
    """Return the name of the dataset that stores a feed's buffered rows."""
    return f"held_{feed}"


class Watermark(NamedTuple):
    """Event-time watermark. No more rows earlier than `now` are expected; `before` is the previous batch's value."""

    before: int
    now: int

    @property
    def has_moved(self) -> bool:
        return self.now > self.before


@dataclass
class Backlog:
    """The new and buffered rows to process in one micro-batch. May contain duplicates.

    `earliest` holds the minimum `ts_us` of each feed's new rows, if any, and `latest` the maximum ever seen per feed.
    If `is_rewound` is set, previously written results must be recomputed.
    """

    draft: Draft
    arrived: DataFrame
    stored: dict[str, DataFrame]
    horizons: dict[str, Watermark]
    earliest: dict[str, int]
    latest: dict[str, int]
    is_rewound: bool = False
    kept: set[str] = field(default_factory=set)

    @property
    def horizon(self) -> Watermark:
        """The minimum watermark across all feeds."""
        return Watermark(*map(min, zip(*self.horizons.values())))

    def new(self, feed: str) -> DataFrame:
        return self.arrived.where(F.col("feed") == feed)

    def rows(self, feed: str, start_us: int = MIN_TIMESTAMP_US) -> DataFrame:
        """Return a feed's buffered and new rows from `start_us` on. Older buffer files are skipped by their statistics."""
        df = (
            self.new(feed).unionByName(self.stored[feed])
            if feed in self.stored
            else self.new(feed)
        )
        return df.where(F.col("ts_us") >= start_us)

    def keep(self, feed: str, df: DataFrame) -> None:
        """Overwrite a feed's buffer with `df`. If this isn't called, the feed's new rows are appended to the buffer."""
        self.draft.replace(held(feed), df)
        self.kept.add(feed)


def with_feed_columns(df: DataFrame, feed: str, id_column: str) -> DataFrame:
    """Add the columns required by `process_in_event_order`: `feed`, `row_id`, `ts_us` and `received_us`."""
    if "ts_us" not in df.columns:
        df = df.withColumns(
            {"ts_us": F.unix_micros("ts"), "received_us": F.unix_micros("received_at")}
        )
    return df.withColumns({"feed": F.lit(feed), "row_id": F.col(id_column)})


def _lookup_by_feed(values: dict[str, int]) -> Column:
    return F.coalesce(
        *[F.when(F.col("feed") == feed, value) for feed, value in values.items()]
    )


def _append_to_journal(backlog: Backlog, is_out_of_order: Column) -> None:
    """Journal rows as `new`, `overtaken` or `held`, recording the highest previous feed watermark in `settled`."""
    draft = backlog.draft
    max_watermark = max(watermark.before for watermark in backlog.horizons.values())
    entries = [
        backlog.arrived.withColumn(
            "kind", F.when(is_out_of_order, "overtaken").otherwise("new")
        )
    ]
    if max_watermark >= draft.notes.get("snapshot", MIN_TIMESTAMP_US) + SNAPSHOT_EVERY:
        entries += [
            df.withColumn("kind", F.lit("held")) for df in backlog.stored.values()
        ]
        draft.notes["snapshot"] = max_watermark
    draft.append(
        JOURNAL,
        reduce(DataFrame.union, entries).withColumn(
            "settled", F.lit(max_watermark).cast("bigint")
        ),
    )


def _rewind_backlog(backlog: Backlog, target_us: int) -> Backlog:
    """Rebuild the backlog from the last snapshot up to `target_us`, or an earlier one if it missed out-of-order rows."""
    journal = backlog.draft.read(JOURNAL)
    columns = backlog.arrived.columns
    snapshots, snapshot_us = journal.where("kind = 'held'"), -MIN_TIMESTAMP_US
    while target_us < snapshot_us:
        max_watermark = F.coalesce(F.max("settled"), F.lit(MIN_TIMESTAMP_US))
        snapshot_us = (
            snapshots.where(F.col("settled") <= target_us).agg(max_watermark).first()[0]
        )
        replay_df = journal.where("kind != 'held'").where(
            F.col("settled") >= snapshot_us
        )
        target_us = replay_df.where("kind = 'overtaken'").agg(F.min("ts_us")).first()[0]
    snapshot = snapshots.where(F.col("settled") == snapshot_us).select(*columns)
    buffers = {feed: snapshot.where(F.col("feed") == feed) for feed in backlog.horizons}
    watermarks = {
        feed: Watermark(snapshot_us, watermark.now)
        for feed, watermark in backlog.horizons.items()
    }
    earliest_ts = dict(replay_df.groupBy("feed").min("ts_us").collect())
    return Backlog(
        backlog.draft,
        replay_df.select(*columns),
        buffers,
        watermarks,
        earliest_ts,
        backlog.latest,
        is_rewound=True,
    )


def process_in_event_order(
    feeds: Sequence[str],
    late_after_seconds: int,
    process_backlog: Callable[[Backlog, Draft], None],
    rewinds: bool = True,
) -> BatchHandler:
    """Build a batch handler that routes late rows to `late` and the rest to `process_backlog`, which writes the results.

    Disable `rewinds` for jobs with irreversible results, such as trading. Rows behind the watermark then count as late too.
    """
    allowed_lateness_us = late_after_seconds * SECOND

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        current_watermarks = draft.notes.setdefault(
            "horizons", dict.fromkeys(feeds, MIN_TIMESTAMP_US)
        )
        latest_ts = draft.notes.setdefault(
            "latest", dict.fromkeys(feeds, MIN_TIMESTAMP_US)
        )
        prev_watermarks = dict(current_watermarks)
        earliest_ts = {}
        is_late = F.expr(f"received_us - ts_us > {allowed_lateness_us}")
        is_out_of_order = F.col("ts_us") < _lookup_by_feed(prev_watermarks)
        if not rewinds:
            is_late |= is_out_of_order
        on_time_ts = F.when(~is_late, F.col("ts_us"))
        agg_exprs = (
            F.max("received_us"),
            F.min(on_time_ts),
            F.max(on_time_ts),
            F.max(is_late),
        )
        feed_stats = batch.groupBy("feed").agg(*agg_exprs).collect()
        for feed, max_received_us, min_ts, max_ts, _ in feed_stats:
            current_watermarks[feed] = max(
                current_watermarks[feed], max_received_us - allowed_lateness_us
            )
            if min_ts is not None:
                earliest_ts[feed], latest_ts[feed] = min_ts, max(
                    latest_ts[feed], max_ts
                )
        if LATE not in draft or any(has_late for *_, has_late in feed_stats):
            draft.upsert(
                LATE,
                batch.where(is_late).dropDuplicates(["feed", "row_id"]),
                ["feed", "row_id"],
            )

        buffers = {
            feed: draft.read(held(feed)).select(*batch.columns)
            for feed in feeds
            if held(feed) in draft
        }
        watermarks = {
            feed: Watermark(prev_watermarks[feed], current_watermarks[feed])
            for feed in feeds
        }
        backlog = Backlog(
            draft, batch.where(~is_late), buffers, watermarks, earliest_ts, latest_ts
        )
        if rewinds:
            _append_to_journal(backlog, is_out_of_order)
        if out_of_order_ts := [
            min_ts
            for feed, min_ts in earliest_ts.items()
            if min_ts < prev_watermarks[feed]
        ]:
            backlog = _rewind_backlog(backlog, min(out_of_order_ts))
        process_backlog(backlog, draft)
        for feed in sorted(set(feeds) - backlog.kept):
            if backlog.is_rewound:
                backlog.keep(feed, backlog.rows(feed))
            elif feed in earliest_ts:
                draft.append(held(feed), backlog.new(feed))

    return process_batch


def last_ticks(ticks: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` ticks per symbol from deduplicated input. Spark also applies the limit before the shuffle."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("ts"), F.desc("tick_id"))
    return (
        ticks.withColumn("age", F.row_number().over(newest_first))
        .where(F.col("age") <= count)
        .drop("age")
    )
