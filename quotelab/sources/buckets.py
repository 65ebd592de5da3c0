"""Bucketed, sorted tables in the session catalog. Tables with the same layout join without a shuffle."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelab.sources.folders import Folder

LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BucketLayout:
    """A table's bucket columns (`keys`), number of buckets (`buckets`) and partition columns (`folders`)."""

    keys: Sequence[str]
    buckets: int
    folders: Sequence[str]


def write_bucketed(
    df: DataFrame, table: str, path: str, layout: BucketLayout
) -> DataFrame:
    """Write `df` to a new path as an external table, with one sorted file per bucket in each partition."""
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    if folder.exists(""):
        raise FileExistsError(f"{path} exists already")
    writer = df.repartition(layout.buckets, *layout.keys).write.partitionBy(
        *layout.folders
    )
    writer = writer.bucketBy(layout.buckets, *layout.keys).sortBy(*layout.keys)
    writer.saveAsTable(table, "parquet", path=folder.qualified)
    folder.publish(
        LAYOUT_FILE,
        json.dumps({"columns": spark.table(table).schema.toDDL(), **asdict(layout)}),
    )
    return spark.table(table)


def read_bucketed(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a bucketed table, registering it in the catalog if needed because data files lack bucketing metadata."""
    if not spark.catalog.tableExists(table):
        folder = Folder(spark, path)
        if not folder.exists(LAYOUT_FILE):
            raise FileNotFoundError(f"{path} holds no finished bucketed table")
        layout = json.loads(folder.read_last(LAYOUT_FILE))
        bucket_cols = ", ".join(layout["keys"])
        partition_cols = ", ".join(layout["folders"])
        location = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {table} ({layout["columns"]}) USING parquet PARTITIONED BY ({partition_cols})
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {layout["buckets"]} BUCKETS LOCATION '{location}'"""
        )
        spark.catalog.recoverPartitions(table)
    return spark.table(table)
