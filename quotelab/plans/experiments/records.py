"""Jobs and queries over run metadata: settings, evaluation reports and policy update logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import documents, stopping
from quotelab.session import configured, scratch_path
from quotelab.sources import schemas
from quotelab.sources.reporting import reported
from quotelab.sources.store import Store
from quotelab.sources.tables import read_table, read_tables, table_path

log = logging.getLogger(__name__)


def _flatten_reports(raw_reports: DataFrame, key: str, output: str) -> DataFrame:
    count_exprs = [
        F.expr("count(*) AS documents"),
        F.expr("count_if(report_kind = 'invalid') AS invalid"),
    ]
    with (
        configured(
            raw_reports.sparkSession, documents.ALLOW_DUPLICATE_KEYS_CONF, "true"
        ),
        Store(raw_reports.sparkSession, output).commit() as txn,
        reported(
            documents.parse_reports(raw_reports, key), count_exprs, txn
        ) as observed_df,
    ):
        txn.replace("reports", observed_df)
    if invalid_count := txn.notes["report"].get("invalid"):
        log.warning(
            "%d evaluation documents are not valid JSON; they are listed in %s",
            invalid_count,
            output,
        )
    return documents.report_metrics(txn.read("reports"), key)


def flatten_reports(spark: SparkSession, runs: str, output: str) -> DataFrame:
    """Parse the runs' evaluation reports into the `reports` dataset and return their metrics.

    Reports with malformed JSON are kept in the dataset with `report_kind` set to `invalid`, and counted in a warning.
    """
    return _flatten_reports(
        spark.read.schema(schemas.STRATEGY_RUNS).parquet(runs), "run_id", output
    )


def flatten_report_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse a directory of evaluation reports, one per JSON file, into `reports` and return their metrics."""
    raw_reports = spark.read.text(source, wholetext=True, pathGlobFilter="*.json")
    return _flatten_reports(
        raw_reports.selectExpr(
            "_metadata.file_name AS file_name", "value AS report_json"
        ),
        "file_name",
        output,
    )


def evaluation_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics from all evaluation and comparison reports, per run and agent."""
    return flatten_reports(
        spark, table_path(data_dir, "strategy_runs"), scratch_path(spark, "reports")
    )


def effective_run_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's effective settings after merging its config layers."""
    return documents.effective_settings(read_table(spark, data_dir, "strategy_runs"))


def early_stop_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's patience-based early-stopping point and its best checkpoint up to that point."""
    return stopping.early_stops(read_table(spark, data_dir, "training_logs"))


def kl_stop_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's updates through the first above the KL limit, with decayed learning rate and entropy weight."""
    return stopping.schedule_until_divergence(
        *read_tables(spark, data_dir, "training_logs", "strategy_runs")
    )
