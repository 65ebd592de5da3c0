"""Read downloaded daily gzip CSV files at `EXCHANGE/SYMBOL/DATASET/SYMBOL_DATASET_DATE.csv.gz`.

For a high-volume day, that path may be a directory of gzip part files, which tasks can read in parallel.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelab.session import create_small_df
from quotelab.sources import schemas
from quotelab.sources.delivered import line_id, list_files, read_csv_files
from quotelab.sources.salvage import read_csv_files_permissive

DATA_FILE_PATTERN = r"/([^/]+/[^/]+/[^/]+/[^/]+\d\.csv\.gz)(?:/part-[^/]+)?$"
TRADE_FOLDER = "trades"
BOOK_FOLDER_PATTERN = "book_snapshot_[^/]*"
BAD_LINES_SCHEMA = "name string, line_no bigint, status string, text string"


class DownloadReadResult(NamedTuple):
    """The valid `rows`, the skipped `bad_lines`, and the `failures` for unreadable files."""

    rows: DataFrame
    bad_lines: DataFrame
    failures: DataFrame


@dataclass(frozen=True)
class DownloadFolder:
    """Reader for a download directory, optionally filtered by exchange or symbol.

    `catalog` is the downloader's table of landed files, referenced by each row's `file_id`. Without it, the directory
    is listed and file IDs are hashed from paths. Rows without an ID get one from their file name and line number.
    """

    spark: SparkSession
    root: str
    catalog: str | None = None
    exchange: str | None = None
    symbol: str | None = None

    def files(self) -> DataFrame:
        if self.catalog:
            return self._wanted(
                self.spark.read.schema(schemas.LANDED_FILES).parquet(self.catalog)
            )
        by_file = self._parts.groupBy(
            F.xxhash64("file_path").alias("file_id"), "file_path"
        )
        return by_file.agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("landed_at").alias("landed_at"),
        )

    def trades(self, skip: DataFrame) -> DownloadReadResult:
        """Read the trade files, without opening those whose `file_path` is in `skip`."""
        return self._read(schemas.TRADE_PRINTS, TRADE_FOLDER, skip)

    def books(self, skip: DataFrame) -> DownloadReadResult:
        """Read the order book snapshot files, without opening those whose `file_path` is in `skip`."""
        return self._read(schemas.BOOK_SNAPSHOTS, BOOK_FOLDER_PATTERN, skip)

    @cached_property
    def _parts(self) -> DataFrame:
        subdirs = (
            list(filter(None, [self.exchange, self.symbol])) if self.exchange else []
        )
        files_df = list_files(
            self.spark,
            "/".join([self.root.rstrip("/"), *subdirs]),
            spread_levels=2 - len(subdirs),
        )
        parts_df = files_df.withColumns(
            {
                "name": F.regexp_extract("path", DATA_FILE_PATTERN, 0),
                "file_path": _data_file("path"),
            }
        )
        return self._wanted(parts_df.where("file_path != ''"))

    def _wanted(self, files_df: DataFrame) -> DataFrame:
        for depth, name in enumerate((self.exchange, self.symbol), 1):
            if name is not None:
                files_df = files_df.where(_folder_name(depth) == name)
        return files_df

    def _read(
        self, schema: str, dataset_pattern: str, skip: DataFrame
    ) -> DownloadReadResult:
        id_column, *data_cols = StructType.fromDDL(schema).names
        parts_df = self._parts.where(
            _folder_name(3).rlike(f"^{dataset_pattern}$")
        ).join(skip, "file_path", "left_anti")
        required = [
            name for name in data_cols if name not in ("file_id", "received_us")
        ]
        (rows, failures), bad_lines = read_csv_files(
            parts_df, schema, required
        ), create_small_df(self.spark, [], BAD_LINES_SCHEMA)
        if not failures.isEmpty():
            non_null_ts_schema = schema.replace("ts_us bigint", "ts_us bigint NOT NULL")
            recovered = read_csv_files_permissive(
                parts_df.join(failures, "name", "left_semi"),
                non_null_ts_schema,
                required,
            )
            rows = rows.unionByName(recovered.sound)
            bad_lines = recovered.bad
            failures = recovered.failures
        rows = rows.withColumn(id_column, F.coalesce(id_column, line_id()))
        if not self.catalog:
            rows = rows.withColumn("file_id", F.xxhash64(_data_file("name")))
        return DownloadReadResult(
            rows.select(id_column, *data_cols),
            bad_lines.select(_data_file("name").alias("file_path"), "*"),
            failures.withColumn("name", _data_file("name")),
        )


def _data_file(path_col: str) -> Column:
    return F.regexp_extract(path_col, DATA_FILE_PATTERN, 1)


def _folder_name(depth: int) -> Column:
    return F.split_part("file_path", F.lit("/"), F.lit(depth))
