"""Download folder conversion jobs: file pairing, batch conversion, incremental refresh and backfill."""

import functools
import itertools
import operator
from collections.abc import Sequence
from datetime import UTC, date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.clock import DAY, MILLISECOND
from quotelab.operators import catalog
from quotelab.operators.feeds import SESSION, with_session_date
from quotelab.operators.joins import lookup
from quotelab.operators.replay import (
    STORAGE_SORT_KEYS,
    profile_aggregates,
    trade_book_replay,
)
from quotelab.plans.market.replay import write_sessions
from quotelab.session import materialize, scratch_path, create_small_df
from quotelab.sources import schemas
from quotelab.sources.downloads import DownloadFolder
from quotelab.sources.reporting import reported
from quotelab.sources.store import Draft, Store
from quotelab.sources.tables import read_table, table_path, table_paths

STATUSES = ("written", "empty", "no_book", "failed")


def convert_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    bin_ms: int = 100,
    exchange: str | None = None,
    symbol: str | None = None,
    files: str | None = None,
    folder_per_symbol: bool = False,
) -> DataFrame:
    """Convert all paired sessions in a download folder in one job and return a report row per trade file.

    `files` is the downloader's table of landed files; if omitted, the folder is listed. A session's status is
    `written`, `empty`, `no_book`, or `failed` if one of its files is truncated or missing a column. Corrupt lines are
    skipped, counted in the report and recorded in `bad_lines`. Empty files are valid, and only paired files are read.
    A rerun overwrites the stored rows of each reported session, unless the session failed.
    """
    folder = DownloadFolder(spark, source, files, exchange, symbol)
    files_df = folder.files()
    paired_df = catalog.pair_sessions(files_df).where("status = 'paired'")
    paired_files = files_df.join(
        paired_df.selectExpr("explode(array(trade_file_id, book_file_id)) AS file_id"),
        "file_id",
    )
    unpaired_files = materialize(
        files_df.select("file_path").subtract(paired_files.select("file_path")),
        "unpaired-files",
    )
    trade_feed = folder.trades(unpaired_files)
    book_feed = folder.books(unpaired_files)
    failures_by_file = trade_feed.failures.union(book_feed.failures).groupBy(
        F.col("name").alias("file_path")
    )
    file_errors = failures_by_file.agg(F.expr("max(name || ': ' || error) AS error"))
    pairs = materialize(
        catalog.pair_checked_sessions(files_df.join(file_errors, "file_path", "left")),
        "pairs",
    )
    valid_pairs = pairs.where("status = 'paired' AND error IS NULL")

    def join_valid_pairs(df: DataFrame, file_id_col: str, row_id_col: str) -> DataFrame:
        pair_lookup = valid_pairs.select(
            F.col(file_id_col).alias("file_id"),
            F.struct(*STORAGE_SORT_KEYS, "trade_file_id").alias("pair"),
        )
        return lookup(df, pair_lookup, ["file_id"], spread_by=[row_id_col])

    trades = join_valid_pairs(trade_feed.rows, "trade_file_id", "trade_id")
    books = join_valid_pairs(book_feed.rows, "book_file_id", "snapshot_id")
    replay_df = trade_book_replay(trades, books, bin_ms * MILLISECOND, also_by=["pair"])
    replay_df = (
        replay_df.drop(*SESSION)
        .selectExpr("pair.*", "* EXCEPT (pair)")
        .sortWithinPartitions(*STORAGE_SORT_KEYS, "ts")
    )

    with Store(spark, output).commit() as draft:
        write_sessions(draft, replay_df, folder_per_symbol, keys_from="converted")
        draft.upsert(
            "converted",
            pairs.where("error IS NULL").select(*SESSION).distinct(),
            SESSION,
        )
        draft.replace("bad_lines", trade_feed.bad_lines.union(book_feed.bad_lines))
        metrics = (
            draft.written("replay").groupBy("trade_file_id").agg(*profile_aggregates())
        )
        pairs_with_counts = pairs.join(
            _bad_line_counts(pairs, files_df, draft.read("bad_lines")),
            "trade_file_id",
            "left",
        )
        report = pairs_with_counts.join(metrics, "trade_file_id", "left").selectExpr(
            "trade_file_id",
            "book_file_id",
            *SESSION,
            """CASE WHEN status = 'no_book' THEN status WHEN error IS NOT NULL THEN 'failed'
                    WHEN row_count IS NULL THEN 'empty' ELSE 'written' END AS status""",
            "coalesce(row_count, 0) AS replay_rows",
            "first_ts",
            "last_ts",
            "mean_spread",
            "mean_volatility",
            "coalesce(bad_lines, 0) AS bad_lines",
            "error",
        )
        status_counts = [
            F.count_if(F.col("status") == status).alias(status) for status in STATUSES
        ]
        with reported(report, status_counts, draft) as observed_df:
            draft.upsert("sessions", observed_df, SESSION)
    return draft.written("sessions")


def _bad_line_counts(
    pairs: DataFrame, files_df: DataFrame, bad_lines: DataFrame
) -> DataFrame:
    pair_file_ids = pairs.selectExpr(
        "trade_file_id", "explode(array(trade_file_id, book_file_id)) AS file_id"
    )
    counts_by_file = bad_lines.groupBy("file_path").count().join(files_df, "file_path")
    return (
        pair_file_ids.join(counts_by_file, "file_id")
        .groupBy("trade_file_id")
        .agg(F.sum("count").alias("bad_lines"))
    )


def _exclude_processed_files(df: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return rows from unprocessed files. Detection uses only file IDs, whose range is pushed down to the scan."""
    file_key = ["feed", "file_id"]
    new_files = materialize(
        df.select(*file_key).distinct().join(processed_files, file_key, "left_anti"),
        "new-files",
    )
    in_id_range = F.col("file_id").between(
        *new_files.agg(F.min("file_id"), F.max("file_id")).first()
    )
    return lookup(df.where(in_id_range), new_files, file_key, SESSION, "left_semi")


def _read_unprocessed_inputs(
    draft: Draft, feed: str, df: DataFrame, is_complete: bool
) -> DataFrame:
    """Read the Parquet files not yet processed by a complete load, and mark them as processed if `is_complete`."""
    spark = draft.spark
    tracking_table = f"{feed}_inputs"
    input_files = create_small_df(
        spark, [{"path": path} for path in df.inputFiles()], "path string"
    )
    unprocessed_files = (
        materialize(input_files.subtract(draft.read(tracking_table)), "inputs")
        if tracking_table in draft
        else input_files
    )
    if is_complete:
        draft.append(tracking_table, unprocessed_files)
    return spark.read.schema(df.schema).parquet(
        *[unquote(path) for (path,) in unprocessed_files.collect()]
    )


def _date_range_predicate(days: Sequence[int]) -> Column:
    """Build a predicate matching `ts_us` on the given days, merging consecutive days into ranges for data skipping."""
    day_groups = [
        list(group)
        for _, group in itertools.groupby(
            enumerate(sorted(days)), lambda pair: pair[1] - pair[0]
        )
    ]
    predicates = [
        F.col("ts_us").between(group[0][1] * DAY, (group[-1][1] + 1) * DAY - 1)
        for group in day_groups
    ]
    return functools.reduce(operator.or_, predicates, F.lit(False))


def refresh_replay(
    spark: SparkSession,
    files: str,
    trades: str,
    books: str,
    output: str,
    landed_before: datetime | None = None,
    bin_ms: int = 100,
    folder_per_symbol: bool = False,
) -> DataFrame:
    """Incrementally load unprocessed files and rebuild only the affected sessions.

    If `landed_before` is set, only files that landed before it are included. The processed `files` log, the `replay`
    rows and the `sessions` metrics are committed together. Returns the metrics of the affected sessions. Only Parquet
    files added since the last load without `landed_before` are scanned for new rows.
    """
    raw_feeds = {
        "trades": spark.read.schema(schemas.TRADE_PRINTS).parquet(trades),
        "book": spark.read.schema(schemas.BOOK_SNAPSHOTS).parquet(books),
    }

    def prepare_feed(df: DataFrame) -> DataFrame:
        if landed_before is not None:
            landed_files = (
                spark.read.schema(schemas.LANDED_FILES)
                .parquet(files)
                .where(F.col("landed_at") < landed_before)
            )
            df = lookup(
                df, landed_files.select("file_id"), ["file_id"], ["ts_us"], "left_semi"
            )
        return with_session_date(df)

    feeds = {name: prepare_feed(df) for name, df in raw_feeds.items()}
    with Store(spark, output).commit() as draft:
        is_initial_load = "files" not in draft
        unprocessed_feeds = {
            name: prepare_feed(
                _read_unprocessed_inputs(draft, name, df, landed_before is None)
            )
            for name, df in raw_feeds.items()
        }
        file_session_dfs = [
            df.select(F.lit(name).alias("feed"), "file_id", *SESSION)
            for name, df in unprocessed_feeds.items()
        ]
        candidate_files = DataFrame.union(*file_session_dfs)
        draft.append(
            "files",
            (
                candidate_files
                if is_initial_load
                else _exclude_processed_files(candidate_files, draft.read("files"))
            ).distinct(),
        )
        affected_sessions = draft.written("files").select(*SESSION).distinct()
        if not is_initial_load:
            date_filter = _date_range_predicate(
                [
                    day
                    for (day,) in affected_sessions.select(F.unix_date("session_date"))
                    .distinct()
                    .collect()
                ]
            )
            feeds = {
                name: lookup(
                    df.where(date_filter),
                    affected_sessions,
                    SESSION,
                    ["ts_us"],
                    "left_semi",
                )
                for name, df in feeds.items()
            }
        replay_df = trade_book_replay(
            feeds["trades"], feeds["book"], bin_ms * MILLISECOND
        )
        write_sessions(draft, replay_df, folder_per_symbol, keys_from="sessions")
        metrics = (
            draft.written("replay")
            .groupBy(*SESSION)
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("sum(amount) AS total_amount"),
                F.expr("avg(midprice) AS mean_midprice"),
            )
        )
        draft.upsert(
            "sessions",
            affected_sessions.join(metrics, SESSION, "left").fillna(0, ["row_count"]),
            SESSION,
        )
    return draft.written("sessions")


def plan_backfill(
    spark: SparkSession,
    files: str,
    datasets: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Classify each known instrument's daily files in a date range as present, empty or missing."""
    files_df = spark.read.schema(schemas.LANDED_FILES).parquet(files)
    return catalog.build_backfill_plan(files_df, datasets, first_day, last_day)


def session_file_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each landed trade file with the book file for the same instrument and day."""
    return catalog.pair_sessions(read_table(spark, data_dir, "landed_files"))


def download_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 27),
    last_day: date = date(2024, 3, 2),
) -> DataFrame:
    """Report which trade files and five-level book files in a date range still need to be downloaded."""
    files = table_path(data_dir, "landed_files")
    return plan_backfill(
        spark, files, ["trades", "book_snapshot_5"], first_day, last_day
    )


def replay_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Load files landed before a cutoff, then the rest, and report how late-arriving files changed each session."""
    inputs = table_paths(data_dir, "landed_files", "trade_prints", "book_snapshots")
    output = scratch_path(spark, "replay-refresh")
    initial_df = refresh_replay(spark, *inputs, output, landed_before=cutoff)
    incremental_df = refresh_replay(spark, *inputs, output)
    old_df, new_df = (
        df.selectExpr(
            *SESSION, f"struct(row_count, total_amount, mean_midprice) AS {name}"
        )
        for name, df in (("old", initial_df), ("new", incremental_df))
    )
    return old_df.join(new_df, SESSION, "full").selectExpr(
        *SESSION,
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'added' ELSE 'rebuilt' END AS outcome",
        "coalesce(old.row_count, 0) AS rows_before",
        "coalesce(new, old).row_count AS rows_after",
        "coalesce(new, old).total_amount AS total_amount",
        "coalesce(new, old).mean_midprice AS mean_midprice",
    )
