"""Ingest external CSV files with distributed listing, header-based column matching and per-file error reporting.

Spark's CSV source omits empty files, maps columns by position, has no line numbers, and either fails on a corrupt
file or silently drops the rest of it. Instead, tasks stream files, or splits of large ones, through Arrow's reader.
"""

import csv
import functools
import io
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators.joins import lookup
from quotelab.session import arrow_schema, fan_out, materialize, create_small_df
from quotelab.sources.folders import Folder
from quotelab.sources.parts import FileSplit, arrow_location, plan_splits

LISTING_SCHEMA = "path string, name string, is_folder boolean, size_bytes bigint, landed_at timestamp"
BLOCK_BYTES = 8 * 2**20

# Arrow raises OSError for both decompression errors and storage failures; only the message distinguishes them.
DECOMPRESSION_ERROR_PATTERN = r"Truncated compressed|zlib inflate|\w+ decompress"
BLOCK_SIZE_ERROR_PATTERN = r"straddl|Empty CSV file or block"

# Parse integers as decimals, since tables with missing values are often written with 10.0 for 10.
INTEGER_PARSE_TYPE = pa.decimal128(25, 6)
NUMERIC_NULL_VALUES = ["", "NaN", "nan"]


class FileReadResult(NamedTuple):
    """Parsed `rows` with their file `name` and `line_no`, and `failures` with each failed file's `name` and `error`."""

    rows: DataFrame
    failures: DataFrame


def _list_folder(folder: dict, recursive: bool) -> Iterator[dict]:
    filesystem, location = arrow_location(folder["path"])
    for info in filesystem.get_file_info(
        fs.FileSelector(location, recursive=recursive)
    ):
        relative_path = info.path[len(location) :]
        if not re.search("/[._]", relative_path):
            entry = {
                "path": folder["path"] + relative_path,
                "name": (folder["name"] + relative_path).lstrip("/"),
            }
            yield {
                **entry,
                "is_folder": not info.is_file,
                "size_bytes": info.size,
                "landed_at": info.mtime,
            }


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
        for folder in batch.filter(batch["is_folder"]).to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(_list_folder(folder, recursive)), batch.schema
            )


def list_files(spark: SparkSession, root: str, spread_levels: int = 0) -> DataFrame:
    """List files recursively, with `name` relative to `root`. Names starting with `.` or `_` are skipped.

    Directories at depth `spread_levels` are distributed across tasks and listed in parallel.
    """
    entries = create_small_df(
        spark,
        [{"path": Folder(spark, root).qualified, "name": "", "is_folder": True}],
        LISTING_SCHEMA,
    )
    for _ in range(spread_levels):
        entries = fan_out(
            entries.mapInArrow(
                functools.partial(_expand_folders, recursive=False), LISTING_SCHEMA
            ),
            "path",
        )
    entries = entries.mapInArrow(
        functools.partial(_expand_folders, recursive=True), LISTING_SCHEMA
    )
    return materialize(entries.where("NOT is_folder").drop("is_folder"), "listing")


def read_header(stream: io.BufferedReader, required: Sequence[str]) -> list[str]:
    """Return the column names from the first non-blank line, of any length, or an empty list for an empty file."""
    header = next((line for line in stream if line.strip()), b"")
    csv.field_size_limit(max(csv.field_size_limit(), len(header)))
    names = next(csv.reader([header.decode("utf-8-sig")]))
    if names and (missing := [name for name in required if name not in names]):
        raise ValueError(f"the header lacks {missing}")
    return names


def _read_csv_batches(
    part: FileSplit, schema: pa.Schema, required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a split's record batches, retrying with larger blocks if needed. Arrow requires lines to fit in a block."""
    with FileSplit(part.path).lines() as stream:
        header = read_header(stream, required)
        if not stream.read(1):
            return
    convert_options = pyarrow.csv.ConvertOptions(
        column_types={
            field.name: INTEGER_PARSE_TYPE if field.type == pa.int64() else field.type
            for field in schema
        },
        null_values=NUMERIC_NULL_VALUES,
        include_columns=schema.names,
        include_missing_columns=True,
    )
    parse_options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    names = header if part.start else None
    block_size, rows_yielded = BLOCK_BYTES, 0
    while True:
        read_options = pyarrow.csv.ReadOptions(
            use_threads=False, block_size=block_size, column_names=names
        )
        rows_read = 0
        try:
            for batch in pyarrow.csv.open_csv(
                part.open(), read_options, parse_options, convert_options
            ):
                yield batch[max(rows_yielded - rows_read, 0) :].cast(schema)
                rows_read += len(batch)
            return
        except pa.ArrowInvalid as error:
            block_size, rows_yielded = 2 * block_size, max(rows_yielded, rows_read)
            if (
                not re.search(BLOCK_SIZE_ERROR_PATTERN, str(error))
                or block_size >= 2**31
            ):
                raise


def _with_file_line_numbers(df: DataFrame) -> DataFrame:
    """Convert split-relative line numbers to file-relative ones using per-split row counts."""
    offset_expr = (
        "sum(count) OVER (PARTITION BY name ORDER BY _start) - count AS _earlier"
    )
    offsets_df = (
        df.groupBy("name", "_start").count().selectExpr("name", "_start", offset_expr)
    )
    joined_df = lookup(df, offsets_df, ["name", "_start"], ["line_no"])
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("_earlier")).select(
        df.columns
    )


def read_files(
    files_df: DataFrame,
    read_split: Callable[[FileSplit, pa.Schema], Iterator[pa.RecordBatch]],
    schema: str,
    line_breaks: bool,
) -> FileReadResult:
    """Parse each listed file once and number its rows. For a corrupt file, the rows that could be read are kept.

    Storage errors are not recorded as file failures: they fail the task so that Spark retries it. `line_breaks` is
    whether quoted values may contain newlines, which determines where large uncompressed files can be split.
    """
    output_ddl = f"name string, _start bigint, line_no bigint, error string, {schema}"
    data_schema = arrow_schema(schema)
    output_schema = arrow_schema(output_ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            split_key, line_count = {
                "name": part.pop("name"),
                "_start": part["start"],
            }, 0
            try:
                for rows in read_split(FileSplit(**part), data_schema):
                    line_numbers, line_count = np.arange(
                        line_count, line_count + len(rows)
                    ) + 1, line_count + len(rows)
                    metadata = [
                        *(pa.repeat(value, len(rows)) for value in split_key.values()),
                        pa.array(line_numbers),
                    ]
                    yield pa.record_batch(
                        [*metadata, pa.nulls(len(rows), pa.string()), *rows.columns],
                        schema=output_schema,
                    )
            except (OSError, ValueError, csv.Error) as error:
                if isinstance(error, OSError) and not re.match(
                    DECOMPRESSION_ERROR_PATTERN, str(error)
                ):
                    raise
                yield pa.RecordBatch.from_pylist(
                    [{**split_key, "error": str(error)}], output_schema
                )

    splits_df, is_split = plan_splits(files_df, line_breaks)
    parsed_df = materialize(
        fan_out(splits_df, "path", "start").mapInArrow(read_partition, output_ddl),
        "delivered",
    )
    rows, failures = parsed_df.where("error IS NULL").drop("error"), parsed_df.where(
        "error IS NOT NULL"
    )
    if is_split:
        rows = _with_file_line_numbers(rows)
        failures = failures.groupBy("name").agg(
            F.min_by("error", "_start").alias("error")
        )
    return FileReadResult(rows.drop("_start"), failures.select("name", "error"))


def read_csv_files(
    files_df: DataFrame, schema: str, required: Sequence[str]
) -> FileReadResult:
    """Read each listed CSV file once, compressed or not, matching its columns to the schema by name.

    Extra columns are ignored, and missing columns are null unless `required`. Empty numeric fields and NaN are null,
    and an empty file has no rows. A file that is truncated, lacks a required column or has a value of the wrong type
    is reported as a failure and contributes no rows.
    """
    rows, failures = read_files(
        files_df,
        functools.partial(_read_csv_batches, required=required),
        schema,
        line_breaks=True,
    )
    return FileReadResult(
        lookup(rows, failures.drop("error"), ["name"], ["line_no"], "left_anti"),
        failures,
    )


def line_id() -> Column:
    """Build a deterministic row ID, increasing within each file, from the file name's hash and the line number."""
    return F.shiftrightunsigned(F.xxhash64("name"), 2) + F.col("line_no")
