"""A catalog of named feeds with a common tick schema, so that a backtest can use any feed, symbol and day.

Each feed is a plain Parquet table partitioned by day and symbol. Requests become partition filters, so Spark's file
source plans its splits without opening any other file. A Python data source is unsuitable: it can't prune columns,
and Spark 4.1 reuses the splits planned for one filter in later queries on the same DataFrame.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelab.functions.clock import utc_date
from quotelab.operators.feeds import DEFAULT_SIZE, SESSION, with_defaults
from quotelab.operators.joins import lookup
from quotelab.operators.series import Series
from quotelab.session import configured, materialize
from quotelab.sources.folders import Folder

FEED_TICKS = """
    exchange string, symbol string, session_date date, step bigint, ts timestamp, midprice double, spread double,
    bid_size double, ask_size double, num_trades bigint
"""
REQUIRED_TICK_COLUMNS = ("symbol", "ts", "midprice", "spread")
FEED_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]*"
SESSION_TICKS = Series(SESSION, ["ts"])

# By default, Spark lists a feed with one task per directory, and the task overhead far exceeds the listing cost.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _symbol_folder_name(symbol: Column) -> Column:
    """Encode a symbol as a non-empty partition value that is safe on any file system."""
    return F.coalesce(F.nullif(F.url_encode(symbol), F.lit("")), F.lit("~"))


def as_feed_ticks(df: DataFrame) -> DataFrame:
    """Conform `df` to the tick schema, numbering rows within each session as `step`.

    Requires `symbol`, `ts`, `midprice` and `spread`. If missing, `exchange` defaults to an empty string, `bid_size`
    and `ask_size` to 100, and `num_trades` to 0.
    """
    if missing := [name for name in REQUIRED_TICK_COLUMNS if name not in df.columns]:
        raise ValueError(f"a feed needs the columns {missing}")
    size = F.lit(DEFAULT_SIZE)
    filled_df = with_defaults(
        df,
        {
            "exchange": F.lit(""),
            "bid_size": size,
            "ask_size": size,
            "num_trades": F.lit(0),
        },
    )
    with_date_df = filled_df.withColumn(
        "session_date", utc_date(F.unix_micros(F.col("ts").cast("timestamp")))
    )
    schema = StructType.fromDDL(FEED_TICKS)
    typed_df = with_date_df.select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in schema
            if field.name != "step"
        ]
    )
    return SESSION_TICKS.number(materialize(typed_df, "feed"), "step").select(
        *schema.names
    )


class FeedCatalog:
    """Named feeds stored under a root directory. Any job that takes `ticks` accepts a feed as `FOLDER#NAME`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def names(self) -> list[str]:
        return [path.split("/")[-2] for path in self.folder.matching("*/_SUCCESS")]

    def add(self, name: str, df: DataFrame) -> None:
        """Convert `df` with `as_feed_ticks` and append it to a new or existing feed, skipping existing sessions."""
        if not re.fullmatch(FEED_NAME_PATTERN, name):
            raise ValueError(
                f"a feed's name consists of letters, digits, - and _, unlike {name!r}"
            )
        ticks = as_feed_ticks(df)
        if name in self.names():
            days = [day for (day,) in ticks.select("session_date").distinct().collect()]
            ticks = lookup(
                ticks,
                self.read(name, days=days).select(*SESSION).distinct(),
                SESSION,
                ["ts"],
                "left_anti",
            )
        partition_cols = ["session_date", "instrument"]
        rebalanced_df = ticks.withColumn(
            "instrument", _symbol_folder_name(F.col("symbol"))
        ).hint("rebalance", *partition_cols)
        sorted_df = rebalanced_df.sortWithinPartitions(
            *partition_cols, "exchange", "ts"
        )
        sorted_df.write.mode("append").partitionBy(*partition_cols).parquet(
            f"{self.folder.root}/{name}"
        )

    def read(
        self,
        name: str,
        symbols: Sequence[str] | None = None,
        days: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read a feed's ticks, optionally filtered by symbol and UTC date. Filtering does not renumber `step`."""
        if name not in self.names():
            raise ValueError(
                f"{self.folder.root} has no feed {name!r}; choose from {self.names()}"
            )
        with configured(
            self.spark,
            LISTING_PARALLELISM_CONF,
            self.spark.sparkContext.defaultParallelism,
        ):
            df = self.spark.read.schema(f"{FEED_TICKS}, instrument string").parquet(
                f"{self.folder.root}/{name}"
            )
        if symbols is not None:
            partition_values = [
                _symbol_folder_name(F.lit(symbol)) for symbol in symbols
            ]
            df = df.where(
                F.col("instrument").isin(partition_values)
                & F.col("symbol").isin(list(symbols))
            )
        if days is not None:
            df = df.where(F.col("session_date").isin(list(days)))
        return df.select(
            F.lit(name).alias("feed"), *StructType.fromDDL(FEED_TICKS).names
        )
