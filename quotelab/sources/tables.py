"""Parquet readers for a data directory that stores each input table as `NAME.parquet`."""

import re
from datetime import date
from urllib.parse import parse_qs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelab.sources import schemas
from quotelab.sources.shelf import FEED_NAME_PATTERN, REQUIRED_TICK_COLUMNS, FeedCatalog
from quotelab.sources.store import read_dataset


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from plain Parquet files or from an import job's output directory."""
    return read_dataset(spark, path, name, schema=schemas.TABLES[name])


def _read_named_feed(
    spark: SparkSession, catalog_path: str, name: str, query_string: str | None
) -> DataFrame:
    filters = parse_qs(query_string or "", keep_blank_values=True)
    if unknown_keys := filters.keys() - {"symbol", "day"}:
        raise ValueError(
            f"a feed is selected by symbol and day, not by {sorted(unknown_keys)}"
        )
    days = filters.get("day") and list(map(date.fromisoformat, filters["day"]))
    return FeedCatalog(spark, catalog_path).read(name, filters.get("symbol"), days)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read quote ticks, cast to their schema, from Parquet files, a job's `ticks` or `replay` dataset, or a named feed.

    Specify a feed as `CATALOG#NAME`, or filter it with `CATALOG#NAME?symbol=A&symbol=B&day=2024-03-01`.
    Optional columns missing from the source are omitted rather than filled with nulls. Replay rows need no `tick_id`
    because their timestamps are distinct; if they have an exchange, their symbol becomes `EXCHANGE:SYMBOL`.
    """
    feed_match = re.fullmatch(rf"(.+)#({FEED_NAME_PATTERN})(?:\?(.*))?", path)
    df = (
        _read_named_feed(spark, *feed_match.groups())
        if feed_match
        else read_dataset(spark, path, "ticks", "replay")
    )
    if missing_cols := [
        name for name in REQUIRED_TICK_COLUMNS if name not in df.columns
    ]:
        raise ValueError(f"{path} lacks the tick columns {missing_cols}")
    col_exprs = {"tick_id": "0"} | {
        name: name for name in df.columns if name != "trades"
    }
    if dict(df.dtypes).get("trades", "").startswith("array"):
        col_exprs["trades"] = "trades"
    if "exchange" in col_exprs:
        col_exprs["symbol"] = "concat_ws(':', nullif(exchange, ''), symbol)"
    fields = [
        field
        for field in StructType.fromDDL(schemas.QUOTE_TICKS)
        if field.name in col_exprs
    ]
    return df.selectExpr(
        *[
            f"CAST({col_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in fields
        ]
    )
