"""Parse a download directory listing, pair trade and book files, and plan backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.operators.feeds import SESSION

# EXCHANGE/SYMBOL/DATASET/SYMBOL_DATASET_YYYY-MM-DD.csv.gz
DATA_FILE_PATTERN = (
    r"\A([^/]+)/([^/]+)/([^/]+)/\2_\3_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz\z"
)
TRADES = "trades"
BOOK_PREFIX = "book_snapshot_"


def parse_data_file_paths(files: DataFrame) -> DataFrame:
    """Extract the instrument, dataset and date from each path, dropping files that don't match the layout."""
    path_fields = ["exchange", "symbol", "dataset", "session_date"]
    parsed = {
        name: F.regexp_extract("file_path", DATA_FILE_PATTERN, group)
        for group, name in enumerate(path_fields, 1)
    }
    parsed["session_date"] = parsed["session_date"].try_cast("date")
    return files.withColumns(parsed).where("session_date IS NOT NULL")


def pair_sessions(files: DataFrame) -> DataFrame:
    """Pair each trade file with the first book file, by path, for the same instrument and date."""
    return _join_trade_and_book_files(files).drop("book")


def pair_checked_sessions(files: DataFrame) -> DataFrame:
    """Pair files as in `pair_sessions`, keeping the trade file's `error` and falling back to the book file's."""
    return (
        _join_trade_and_book_files(files, "error")
        .withColumn("error", F.coalesce("error", "book.error"))
        .drop("book")
    )


def _join_trade_and_book_files(files: DataFrame, *extra_cols: str) -> DataFrame:
    data_files = parse_data_file_paths(files)
    book_files = (
        data_files.where(F.col("dataset").startswith(BOOK_PREFIX))
        .groupBy(*SESSION)
        .agg(
            F.min(F.struct("file_path", "file_id", *extra_cols)).alias("book"),
            F.count("*").alias("books"),
        )
    )
    return (
        data_files.where(F.col("dataset") == TRADES)
        .join(book_files, SESSION, "left")
        .selectExpr(
            "file_id AS trade_file_id",
            *SESSION,
            "book.file_id AS book_file_id",
            "coalesce(books, 0) AS book_candidates",
            "if(books IS NULL, 'no_book', 'paired') AS status",
            "book",
            *extra_cols,
        )
    )


def build_backfill_plan(
    files: DataFrame, datasets: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Mark each expected daily file as present, empty or missing for every known instrument."""
    if start_date > end_date:
        raise ValueError(
            f"the first day {start_date} lies after the last day {end_date}"
        )
    expected_files = (
        parse_data_file_paths(files)
        .select("exchange", "symbol")
        .distinct()
        .withColumn("dataset", F.explode(F.lit(list(dict.fromkeys(datasets)))))
        .withColumn(
            "session_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
    )
    file_name = F.concat(
        F.concat_ws("_", "symbol", "dataset", "session_date"), F.lit(".csv.gz")
    )
    file_sizes = files.groupBy("file_path").agg(F.max("size_bytes").alias("size"))
    return (
        expected_files.withColumn(
            "file_path", F.concat_ws("/", "exchange", "symbol", "dataset", file_name)
        )
        .join(file_sizes, "file_path", "left")
        .selectExpr(
            *expected_files.columns,
            "file_path",
            "CASE WHEN size IS NULL THEN 'missing' WHEN size > 0 THEN 'present' ELSE 'empty' END AS status",
        )
    )
