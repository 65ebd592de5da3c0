"""CSV, JSON and Parquet readers and writers configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null marker that never occurs in the data distinguishes a quoted empty string from an empty field, which stays null.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\u0000",
    "enforceSchema": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def reader(
    spark: SparkSession,
    file_format: str,
    schema: StructType | str,
    line_breaks: bool = True,
) -> DataFrameReader:
    """Create a reader with an explicit schema. CSV stays splittable unless string columns may have `line_breaks`."""
    df_reader = spark.read.format(file_format).schema(schema)
    if file_format != "csv":
        return df_reader
    ddl = schema if isinstance(schema, str) else schema.simpleString()
    return df_reader.options(
        **CSV_READ_OPTIONS, multiLine=line_breaks and "string" in ddl
    )


def writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    df_writer = df.write.format(file_format)
    if file_format != "parquet":
        df_writer = df_writer.options(
            timestampFormat=TIMESTAMP_FORMAT, timeZone="UTC", ignoreNullFields=False
        )
    return df_writer.options(**CSV_WRITE_OPTIONS) if file_format == "csv" else df_writer


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new path and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Append rows to a CSV log, creating it if needed. Columns follow the given order, or are sorted by name."""
    writer(df.select(*(columns or sorted(df.columns))), "csv").mode("append").save(path)
