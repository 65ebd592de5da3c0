"""Ingest raw gzipped CSV files into typed Parquet tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelab.functions.clock import MILLISECOND
from quotelab.operators import feeds
from quotelab.operators.replay import trade_book_replay
from quotelab.plans.market.replay import write_sessions
from quotelab.sources import files, intake, schemas
from quotelab.sources.delivered import line_id, list_files, read_csv_files
from quotelab.sources.reporting import report_rejected
from quotelab.sources.salvage import read_csv_files_permissive
from quotelab.sources.store import Store

# Vendor feed -> (target table, ID column, DDL for the columns other than timestamp, exchange and symbol).
VENDOR_FEEDS = {
    "trades": ("trade_prints", "trade_id", "side string, price double, amount double"),
    "book": ("book_snapshots", "snapshot_id", "bids string, asks string"),
}
FEED_FOLDER_PATTERN = r"(?:^|/)(trades|book)[^/]*/"
NUMBERED_FILE_PATTERN = r"\A(?:trades|book)/(0|-?[1-9][0-9]*)\.csv\.gz\z"


def ingest_trades(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load valid CSV trades into `trades` and invalid ones into `quarantine`. A rerun adds only new trades."""
    raw_df = files.reader(spark, "csv", schemas.TRADE_PRINTS).load(source)
    with Store(spark, output).commit() as draft:
        intake.load_validated(
            feeds.validated_trades(raw_df), draft, "trades", "trade_id"
        )
    return intake.read_validated(draft, "trades")


def ingest_books(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV snapshots into `book_tops` and malformed rows into `quarantine`. A rerun adds only new snapshots."""
    raw_df = files.reader(spark, "csv", schemas.BOOK_SNAPSHOTS).load(source)
    with Store(spark, output).commit() as draft:
        intake.load_validated(
            feeds.book_tops(raw_df), draft, "book_tops", "snapshot_id"
        )
    return draft.read("book_tops").drop("status")


def _vendor_file_id() -> Column:
    return F.coalesce(
        F.regexp_extract("name", NUMBERED_FILE_PATTERN, 1).try_cast("bigint"),
        F.xxhash64("name"),
    )


def _vendor_files(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Return the file listing with `feed` and `file_id`, and the `name` and `error` of files that match no feed."""
    files_df = list_files(spark, source, spread_levels=1).where(
        F.col("name").rlike(r"\.csv(\.gz)?\z")
    )
    files_df = files_df.withColumns(
        {
            "feed": F.regexp_extract("name", FEED_FOLDER_PATTERN, 1),
            "file_id": _vendor_file_id(),
        }
    )
    return files_df, files_df.where("feed = ''").select(
        "name", F.lit("it lies in no folder of a feed").alias("error")
    )


def _as_feed_table(lines: DataFrame, feed: str) -> DataFrame:
    table, id_column, _ = VENDOR_FEEDS[feed]
    timestamp_cols = dict.fromkeys(("ts_us", "received_us"), F.col("timestamp"))
    df = lines.withColumns(
        {id_column: line_id(), "file_id": _vendor_file_id(), **timestamp_cols}
    )
    return df.select(*StructType.fromDDL(schemas.TABLES[table]).names, "line_no")


def import_vendor_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV files without IDs or arrival times into `trade_prints` and `book_snapshots`, and return all rows.

    The feed is inferred from the enclosing `trades...` or `book...` directory. The file ID is the number in
    `FEED/NUMBER.csv.gz`, falling back to a hash of the file name. Row IDs increase within a file, so identical rows
    stay distinct and line order breaks ties. The replay jobs accept the output directory for either feed. Loading is
    incremental: a file is reloaded only if it has changed, which replaces its rows. Files that fail to load are listed
    in `rejected`. Files may be gzipped or uncompressed; large uncompressed files are split across tasks.
    """
    files_df, rejected = _vendor_files(spark, source)
    with Store(spark, output).commit() as draft:
        for feed, (table, _, value_ddl) in VENDOR_FEEDS.items():
            pending_files, tracking_table = (
                files_df.where(F.col("feed") == feed),
                f"{feed}_files",
            )
            if tracking_table in draft:
                pending_files = pending_files.join(
                    draft.read(tracking_table),
                    ["file_id", "size_bytes", "landed_at"],
                    "left_anti",
                )
            schema = f"timestamp bigint, exchange string, symbol string, {value_ddl}"
            df, failures = read_csv_files(
                pending_files, schema, StructType.fromDDL(schema).names
            )
            draft.upsert(
                table, _as_feed_table(df, feed), ["file_id"], keys_from=tracking_table
            )
            draft.upsert(
                tracking_table,
                pending_files.join(failures, "name", "left_anti"),
                ["file_id"],
            )
            rejected = rejected.union(failures)
        report_rejected(rejected, draft)
    return feeds.vendor_lines(draft.read("trade_prints"), draft.read("book_snapshots"))


def salvage_vendor_files(
    spark: SparkSession, source: str, output: str, bin_ms: int = 100
) -> DataFrame:
    """Convert vendor files, quarantining corrupt lines, and return every data line with its `status`.

    Uses the same file layout and row IDs as `import_vendor_files`. Valid lines are used to build the `replay` dataset.
    `quarantine` lists each invalid line with its file, line number, status and raw text. `files` holds the valid and
    invalid line counts per file, plus an `error` for any file that could not be read completely.
    """
    files_df, failures = _vendor_files(spark, source)
    valid_dfs, invalid_dfs, count_dfs = [], [], []
    for feed, (*_, value_ddl) in VENDOR_FEEDS.items():
        schema = (
            f"timestamp bigint NOT NULL, exchange string, symbol string, {value_ddl}"
        )
        parsed = read_csv_files_permissive(
            files_df.where(F.col("feed") == feed),
            schema,
            StructType.fromDDL(schema).names,
        )
        valid_dfs.append(_as_feed_table(parsed.sound, feed))
        invalid_dfs.append(
            parsed.bad.select(
                F.lit(feed).alias("feed"), _vendor_file_id().alias("file_id"), "*"
            )
        )
        count_exprs = F.expr("count_if(status = 'ok') AS sound_lines"), F.expr(
            "count_if(status != 'ok') AS bad_lines"
        )
        count_dfs.append(parsed.lines.groupBy("name").agg(*count_exprs))
        failures = failures.union(parsed.failures)
    report = files_df.select("feed", "file_id", "name").join(
        reduce(DataFrame.union, count_dfs), "name", "left"
    )
    with Store(spark, output).commit() as draft:
        write_sessions(draft, trade_book_replay(*valid_dfs, bin_ms * MILLISECOND))
        draft.replace(intake.QUARANTINE, reduce(DataFrame.union, invalid_dfs))
        draft.replace(
            "files",
            report.fillna(0, ["sound_lines", "bad_lines"]).join(
                failures, "name", "left"
            ),
        )
    line_cols = ["feed", "file_id", "line_no", "status"]
    valid_lines = feeds.vendor_lines(*valid_dfs).withColumn("status", F.lit("ok"))
    return (
        draft.read(intake.QUARANTINE)
        .select(*line_cols)
        .unionByName(valid_lines, allowMissingColumns=True)
    )
