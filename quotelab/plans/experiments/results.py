"""Result tables for parameter sweeps and multi-seed experiments, and run manifests for reproducibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import experiments
from quotelab.session import scratch_path
from quotelab.sources import schemas
from quotelab.sources.delivered import list_files, read_csv_files
from quotelab.sources.reporting import report_rejected
from quotelab.sources.store import Store, publish
from quotelab.sources.tables import read_tables, table_paths

RUN_LOG_PATTERN = r"(?:^|/)run_([^/]*)\.csv\z"


def _read(spark: SparkSession, runs: str, logs: str) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.schema(schemas.STRATEGY_RUNS).parquet(runs),
        spark.read.schema(schemas.EPISODE_LOGS).parquet(logs),
    )


def report_sweeps(spark: SparkSession, runs: str, logs: str, output: str) -> DataFrame:
    """Write `results` as CSV, covering the full parameter grid of each risk sweep."""
    return publish(
        experiments.sweep_results(*_read(spark, runs, logs)), output, "results", "csv"
    )


def report_seeds(spark: SparkSession, runs: str, logs: str, output: str) -> DataFrame:
    """Write per-seed `results` and a `summary` aggregated across seeds as CSV."""
    with Store(spark, output).commit() as draft:
        draft.replace(
            "results", experiments.seed_results(*_read(spark, runs, logs)), "csv"
        )
        draft.replace(
            "summary",
            experiments.aggregate_across_seeds(draft.read("results"), "experiment_id"),
            "csv",
        )
    return draft.read("summary")


def publish_manifests(
    spark: SparkSession, runs: str, logs: str, output: str
) -> DataFrame:
    """Upsert one JSON record per training run into `manifests`, with its metrics, config text and config hash."""
    with Store(spark, output).commit() as draft:
        draft.upsert(
            "manifests",
            experiments.run_manifests(*_read(spark, runs, logs)),
            ["run_id"],
            "json",
        )
    return draft.written("manifests")


def report_episode_logs(
    spark: SparkSession, source: str, runs: str, output: str
) -> DataFrame:
    """Aggregate CSV episode logs with varying schemas into one `report` per experiment, written as JSON.

    A log without `run_id` must be named `run_ID.csv`. Files that fail to load or have rows with no resolvable run ID
    are listed in `rejected`.
    """
    files_df = list_files(spark, source).where(F.col("name").rlike(r"\.csv(\.gz)?\z"))
    logs, failures = read_csv_files(files_df, schemas.EPISODE_LOGS, ["episode"])
    logs = logs.withColumn(
        "run_id",
        F.coalesce(
            "run_id", F.regexp_extract("name", RUN_LOG_PATTERN, 1).try_cast("bigint")
        ),
    )
    missing_run_id = (
        logs.where("run_id IS NULL")
        .select("name", F.lit("it has lines of no known run"))
        .distinct()
    )
    with Store(spark, output).commit() as draft:
        report_rejected(failures.union(missing_run_id), draft)
        report = experiments.log_report(
            logs, spark.read.schema(schemas.STRATEGY_RUNS).parquet(runs)
        )
        draft.replace("report", report, "json")
    return draft.read("report")


def import_episode_logs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load all `run_NAME.csv` files into the `episodes` table and write their `summary` as JSON.

    Columns are matched by name, and missing columns are null. Rows are deduplicated within each run, and a rerun
    replaces that run's rows. Files that fail to load are listed in `rejected`.
    """
    files_df = list_files(spark, source).where(F.col("name").rlike(RUN_LOG_PATTERN))
    logs, failures = read_csv_files(files_df, schemas.EPISODE_LOGS, ["episode"])
    named_logs = logs.select(
        F.regexp_extract("name", RUN_LOG_PATTERN, 1).alias("run_name"), "*"
    )
    with Store(spark, output).commit() as draft:
        draft.upsert(
            "episodes",
            named_logs.drop("name", "line_no", "run_id").distinct(),
            ["run_name"],
        )
        draft.replace(
            "summary",
            draft.written("episodes").agg(*experiments.log_summary("run_name")),
            "json",
        )
        report_rejected(failures, draft)
    return draft.read("episodes")


def risk_sweep_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk sweep's results over the full grid, including failed and missing points."""
    inputs = table_paths(data_dir, "strategy_runs", "episode_logs")
    return report_sweeps(spark, *inputs, scratch_path(spark, "sweep-results"))


def sweep_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable and the best risk-adjusted grid point of each risk sweep."""
    tables = read_tables(spark, data_dir, "strategy_runs", "episode_logs")
    return experiments.select_best_grid_points(experiments.sweep_results(*tables))


def multi_seed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and dispersion of each metric across seeds for each multi-seed experiment."""
    inputs = table_paths(data_dir, "strategy_runs", "episode_logs")
    return report_seeds(spark, *inputs, scratch_path(spark, "seed-results"))


def training_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's mean metrics and config hash."""
    inputs = table_paths(data_dir, "strategy_runs", "episode_logs")
    return publish_manifests(spark, *inputs, scratch_path(spark, "run-manifests")).drop(
        "config_text"
    )
