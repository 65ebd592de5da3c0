"""Split large uncompressed CSV files at record boundaries so that tasks can read one file in parallel.

Whether a newline is inside a quoted value depends on all the preceding bytes. Each task therefore scans its block for
both starting states, inside and outside quotes, and a window over the file's blocks resolves the actual state.
"""

import functools
import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.session import arrow_schema, fan_out, materialize

# Config key for the target split size of uncompressed files, in bytes.
PART_BYTES_CONF = "spark.quotelab.partBytes"
DEFAULT_PART_BYTES = 2**27

COMPRESSED_FILE_PATTERN = r"\.(bz2|gz|lz4|zst)\z"
BLOCK_SCAN_SCHEMA = """path string, name string, block bigint, cut_if_outside bigint, cut_if_inside bigint,
    open_if_outside boolean, open_if_inside boolean"""

# A quote opens a quoted value only at the start of a field. Inside the value, quotes are escaped by doubling.
_REST_OF_VALUE = rb'[^"]*+(?:""[^"]*+)*+"'
_QUOTE = rb'(?<![^,\r\n])"' + _REST_OF_VALUE + rb'|(?<=[^,\r\n])"'
BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|' + _QUOTE + rb")*+")
REST_OF_RECORD_PATTERN = re.compile(
    _REST_OF_VALUE + rb'(?:[^"\n]++|' + _QUOTE + rb")*+\n"
)


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and path."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):)?(//[^/]*)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return filesystem, base_path.rstrip("/") + uri_path


class FileSplit(NamedTuple):
    """The byte range [`start`, `stop`) of a file. Defaults to the whole file."""

    path: str
    start: int = 0
    stop: int | None = None

    def open(self) -> pa.NativeFile:
        """Open the split as a stream. Whole files are decompressed based on their extension."""
        filesystem, location = arrow_location(self.path)
        if not self.start and self.stop is None:
            return filesystem.open_input_stream(location)
        file = filesystem.open_input_file(location)
        return file.get_stream(self.start, (self.stop or file.size()) - self.start)

    def lines(self) -> io.BufferedReader:
        return io.BufferedReader(self.open())


def scan_block(path: str, block_start: int, block_end: int, line_breaks: bool) -> dict:
    """Find the first split offset and final quote state of the lines starting in [`block_start`, `block_end`).

    Split offsets always come after the first data line. A file with a multiline header is never split.
    """
    with FileSplit(path).lines() as stream:
        header = b""
        while not header.strip() and (line := stream.readline()):
            header += line
    if not BALANCED_QUOTES_PATTERN.fullmatch(header.removeprefix(BOM_UTF8)):
        return {"open_if_outside": True, "open_if_inside": True}
    seek_offset = max(block_start, len(header)) - 1
    with FileSplit(path, seek_offset).lines() as stream:
        start = seek_offset + len(stream.readline(max(block_end - seek_offset, 0)))
        lines = (
            stream.read(block_end - start - 1) + stream.readline()
            if start < block_end
            else b""
        )
    split_offset = start if lines and start > len(header) else None
    if not line_breaks:
        return {
            "cut_if_outside": split_offset,
            "open_if_outside": False,
            "open_if_inside": False,
        }
    record_tail = REST_OF_RECORD_PATTERN.match(lines)
    return {
        "cut_if_outside": split_offset,
        "cut_if_inside": (
            start + record_tail.end()
            if record_tail and record_tail.end() < len(lines)
            else None
        ),
        "open_if_outside": not BALANCED_QUOTES_PATTERN.fullmatch(lines),
        "open_if_inside": not (
            record_tail and BALANCED_QUOTES_PATTERN.fullmatch(lines, record_tail.end())
        ),
    }


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], size: int, line_breaks: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        scan_result = scan_block(
            row["path"], row["block"] * size, (row["block"] + 1) * size, line_breaks
        )
        yield pa.RecordBatch.from_pylist([row | scan_result], schema)


def _resolve_split_offsets(blocks_df: DataFrame) -> DataFrame:
    """Select each block's split offset based on the quote state at the end of the previous block.

    A block preserves the state, toggles it, or resets it to a fixed value. The state after a block is therefore the
    state after the most recent reset, inverted once for each toggling block since.
    """
    window = "OVER (PARTITION BY path, name ORDER BY block)"
    parity_df = blocks_df.selectExpr(
        "*",
        f"count_if(open_if_outside AND NOT open_if_inside) {window} % 2 = 1 AS flipped",
    )
    reset_expr = (
        "if(open_if_outside = open_if_inside, open_if_outside != flipped, NULL)"
    )
    states_df = parity_df.selectExpr(
        "*", f"coalesce(last({reset_expr}, true) {window}, false) != flipped AS is_open"
    )
    start_expr = (
        f"if(lag(is_open, 1, false) {window}, cut_if_inside, cut_if_outside) AS start"
    )
    return states_df.selectExpr("path", "name", start_expr).where("start IS NOT NULL")


def plan_splits(files_df: DataFrame, line_breaks: bool) -> tuple[DataFrame, bool]:
    """Return splits (`path`, `name`, `start`, `stop`) covering the files, and whether any file may have several.

    `line_breaks` is whether quoted values may contain newlines. Files that are compressed or of unknown size
    are not split.
    """
    size = int(files_df.sparkSession.conf.get(PART_BYTES_CONF, str(DEFAULT_PART_BYTES)))
    first_splits_df = files_df.selectExpr("path", "name", "0L AS start")
    is_large = (
        F.col("size_bytes") > size if "size_bytes" in files_df.columns else F.lit(False)
    )
    large_files_df = files_df.where(
        is_large & ~F.col("path").rlike(COMPRESSED_FILE_PATTERN)
    )
    if large_files_df.isEmpty():
        return first_splits_df.selectExpr("*", "bigint(NULL) AS stop"), False
    blocks_df = large_files_df.selectExpr(
        "path", "name", f"explode(sequence(0L, (size_bytes - 1) div {size})) AS block"
    )
    scan = functools.partial(
        _scan_blocks,
        size=size,
        line_breaks=line_breaks,
        schema=arrow_schema(BLOCK_SCAN_SCHEMA),
    )
    offsets_df = first_splits_df.union(
        _resolve_split_offsets(
            fan_out(blocks_df, "path", "block").mapInArrow(scan, BLOCK_SCAN_SCHEMA)
        )
    )
    splits_df = offsets_df.selectExpr(
        "*", "lead(start) OVER (PARTITION BY path, name ORDER BY start) AS stop"
    )
    return materialize(splits_df, "parts"), True
