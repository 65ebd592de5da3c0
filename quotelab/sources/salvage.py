"""Read malformed CSV files line by line, so that a bad line never affects other lines.

An unclosed quote makes a CSV parser consume the following lines. Here tasks only decompress the files and number
their lines; Spark then splits and validates each line independently. Multiline values are therefore not supported.
"""

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quotelab.session import materialize
from quotelab.sources.delivered import BLOCK_BYTES, read_files, read_header
from quotelab.sources.parts import FileSplit

RAW_LINE_SCHEMA = "text binary, width int, positions array<int>"

# A field is quoted if it begins with a quote. Possessive quantifiers keep matching linear in the line length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
BALANCED_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|nan)\z"
)


class PermissiveReadResult(NamedTuple):
    """Parsed `lines` (`name`, `line_no`, `status` and values) and file-level `failures` (`name`, `error`)."""

    lines: DataFrame
    failures: DataFrame

    @property
    def sound(self) -> DataFrame:
        return self.lines.where("status = 'ok'").drop("status", "text")

    @property
    def bad(self) -> DataFrame:
        return self.lines.where("status != 'ok'").select(
            "name", "line_no", "status", "text"
        )


def _read_raw_lines(
    part: FileSplit, schema: pa.Schema, names: Sequence[str], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of raw data lines with the header's column count (`width`) and the `positions` of `names` in it."""
    with part.lines() as stream:
        header, lines, buffered_bytes = (
            read_header(
                FileSplit(part.path).lines() if part.start else stream, required
            ),
            [],
            0,
        )
        positions = [header.index(name) if name in header else None for name in names]

        def build_batch() -> pa.RecordBatch:
            batch = pa.record_batch([[None], [len(header)], [positions]], schema=schema)
            batch = batch.take(np.zeros(len(lines), int))
            return batch.set_column(0, "text", pa.array(lines, pa.binary()))

        try:
            for line in stream:
                if line := line.rstrip(b"\r\n"):
                    lines.append(line)
                if (buffered_bytes := buffered_bytes + len(line)) > BLOCK_BYTES:
                    yield build_batch()
                    lines, buffered_bytes = [], 0
        except OSError:
            yield build_batch()
            raise
        yield build_batch()


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"(?=[^"]*+\z)', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _is_valid_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == StringType():
        return F.lit(True)
    pattern = NUMBER_PATTERN if field.dataType == DoubleType() else INTEGER_PATTERN
    is_parseable = (
        raw_value.rlike(pattern) & raw_value.try_cast(field.dataType).isNotNull()
    )
    return (
        is_parseable | (F.coalesce(raw_value, F.lit("")) == "")
        if field.nullable
        else is_parseable
    )


def read_csv_files_permissive(
    files_df: DataFrame, schema: str, required: Sequence[str]
) -> PermissiveReadResult:
    """Read and validate every data line of the listed files, matching their columns to the schema by name.

    A line's `status` is the first that applies: `open_quote` for an unclosed quoted field, `field_count` if the field
    count differs from the header's, `bad_value` if a numeric field is invalid or empty in a NOT NULL column, else `ok`.
    Bad lines keep their raw `text` and have null values. Blank lines are skipped. A file that lacks a `required`
    column or fails to decompress is reported as a failure; lines read before the error are kept.
    """
    fields = StructType.fromDDL(schema)
    read_split = functools.partial(
        _read_raw_lines, names=fields.names, required=required
    )
    lines, failures = read_files(
        files_df, read_split, RAW_LINE_SCHEMA, line_breaks=False
    )
    tokens = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(f",({_FIELD})"))
    tokenized_df = lines.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    ).withColumn("parts", tokens)
    raw_values = {
        name: _unquote(F.get("parts", F.col("positions")[i]))
        for i, name in enumerate(fields.names)
    }
    status = (
        F.when(~F.col("text").rlike(BALANCED_LINE_PATTERN), "open_quote")
        .when(F.size("parts") != F.col("width"), "field_count")
        .when(
            functools.reduce(
                lambda acc, field: acc & _is_valid_field(field), fields, F.lit(True)
            ),
            "ok",
        )
        .otherwise("bad_value")
    )
    is_ok = F.col("status") == "ok"
    values = [
        F.when(is_ok, F.col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in fields
    ]
    validated_df = tokenized_df.withColumns(raw_values).withColumn("status", status)
    validated_df = validated_df.select(
        "name",
        "line_no",
        "status",
        F.when(~is_ok, F.col("text")).alias("text"),
        *values,
    )
    return PermissiveReadResult(materialize(validated_df, "salvaged"), failures)
