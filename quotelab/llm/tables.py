"""Read corpus tables from a data directory and materialize intermediate tables in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.session import SHUFFLE_PARTITIONS_CONF, configured, materialize
from quotelab.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))


def materialise_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize the result of a large shuffle and have Spark delete the shuffle files before the next step starts."""
    with configured(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)
