"""Aggregate training experiment results from runs and episode logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.stats import RANK_DECIMALS, sharpe, sum_or_zero
from quotelab.functions.values import nan_to_null, format_two_decimals
from quotelab.functions.variants import parameter_grid, explode_variants
from quotelab.operators.runs import EPISODE_KEY, with_run_columns

# The risk parameter grid: inventory penalties, soft position limits and seeds.
SWEEP_PENALTIES = (0.0025, 0.003, 0.0035)
SWEEP_LIMITS = (25, 30, 40)
DEFAULT_SEEDS = (11, 23, 37)
SWEEP_SEEDS = (11, 23)
GRID_POINT_KEY = ["lambda_inv", "soft_limit", "trial"]

METRICS = ["pnl", "sharpe", "inv_var", "fill_rate", "max_dd"]


def clean_log_lines(logs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Replace NaN metrics with null and deduplicate episode log lines."""
    return logs.select(*EPISODE_KEY, *nan_to_null(*METRICS), *extra_cols).distinct()


def sweep_metrics(logs: DataFrame) -> DataFrame:
    """Compute the metrics used to compare the runs of a sweep."""
    return (
        clean_log_lines(logs, *nan_to_null("mean_inventory"))
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS episodes"),
            F.expr("avg(pnl) AS pnl"),
            sharpe("pnl").alias("sharpe"),
            F.expr("var_pop(mean_inventory) AS inv_var"),
            F.expr("avg(fill_rate) AS fill_rate"),
            F.expr("max(max_dd) AS max_dd"),
        )
    )


def sweep_results(
    runs: DataFrame,
    logs: DataFrame,
    penalties: Sequence[float] = SWEEP_PENALTIES,
    limits: Sequence[int] = SWEEP_LIMITS,
    seeds: Sequence[int] = SWEEP_SEEDS,
) -> DataFrame:
    """Return the latest run for each sweep grid point. Failed and missing points are kept with zeroed metrics."""
    sweep_runs = runs.where("kind = 'sweep'")
    grid_points = explode_variants(
        parameter_grid(lambda_inv=penalties, soft_limit=limits, trial=seeds)
    )
    join_keys = ["experiment_id", *GRID_POINT_KEY]
    latest_runs = (
        sweep_runs.groupBy(*join_keys)
        .agg(F.expr("max(struct(started_at, run_id, error_text)) AS run"))
        .select(*join_keys, "run.run_id", "run.error_text")
        .join(sweep_metrics(logs), "run_id", "left")
    )
    return (
        sweep_runs.select("experiment_id")
        .distinct()
        .select("experiment_id", grid_points)
        .join(latest_runs, join_keys, "left")
        .selectExpr(
            *join_keys,
            "run_id",
            "CASE WHEN run_id IS NULL THEN 'missing' WHEN error_text IS NULL THEN 'ok' ELSE 'failed' END status",
            "error_text",
            *[
                f"if(status = 'ok', coalesce({name}, 0), 0) AS {name}"
                for name in ["episodes", *METRICS]
            ],
        )
    )


def select_best_grid_points(results: DataFrame) -> DataFrame:
    """Select each sweep's best profitable grid point by PnL and by Sharpe ratio."""
    candidate = F.struct("run_id", *GRID_POINT_KEY, "pnl", "sharpe")
    criteria = explode_variants(
        {"criterion": name, "score": F.round(name, RANK_DECIMALS)}
        for name in ("pnl", "sharpe")
    )
    return (
        results.where("pnl > 0")
        .select("*", criteria)
        .groupBy("experiment_id", "criterion")
        .agg(
            F.count("*").alias("candidates"),
            F.min_by(candidate, F.struct(-F.col("score"), *GRID_POINT_KEY)).alias(
                "winner"
            ),
        )
        .select("experiment_id", "criterion", "candidates", "winner.*")
    )


def seed_results(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the five metrics for each run that repeats an experiment with another seed, excluding failed runs."""
    run_metrics = (
        clean_log_lines(logs)
        .groupBy("run_id")
        .agg(
            F.expr("avg(pnl) AS pnl"),
            F.when(F.count("pnl") > 0, sharpe("pnl")).alias("sharpe"),
            F.expr("avg(inv_var) AS inv_var"),
            F.expr("avg(fill_rate) AS fill_rate"),
            F.expr("max(max_dd) AS max_dd"),
        )
    )
    repeat_runs = runs.where("kind = 'repeat' AND error_text IS NULL").select(
        "experiment_id", "run_id", "trial"
    )
    return repeat_runs.join(run_metrics, "run_id")


def aggregate_across_seeds(results: DataFrame, *keys: str) -> DataFrame:
    """Compute each metric's mean and sample standard deviation across a group's runs, with a formatted summary."""
    return (
        results.unpivot(list(keys), METRICS, "metric", "value")
        .groupBy(*keys, "metric")
        .agg(
            F.expr("count(value) AS runs"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS std_value"),
        )
        .withColumn(
            "summary",
            F.concat_ws(
                " ± ",
                format_two_decimals("mean_value"),
                format_two_decimals("std_value"),
            ),
        )
    )


def run_manifests(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each logged run's mean metrics, config text and short config hash."""
    mean_cols = [
        F.avg(name).alias(f"mean_{name}")
        for name in ("pnl", "sharpe", "fill_rate", "inv_var", "max_dd")
    ]
    run_metrics = (
        clean_log_lines(logs)
        .groupBy("run_id")
        .agg(F.count("*").alias("episodes"), *mean_cols)
    )
    return runs.join(run_metrics, "run_id").selectExpr(
        "run_id",
        "trial",
        "planned_steps",
        *run_metrics.columns[1:],
        "substring(md5(config_text), 1, 8) AS config_hash",
        "config_text",
    )


def log_summary(run_col: str) -> list[Column]:
    """Build aggregate expressions for deduplicated log lines, where `run_col` identifies the run."""
    return [
        F.count_distinct(run_col).alias("runs"),
        F.expr("count(*) AS total_episodes"),
        sum_or_zero("episode_length").alias("total_steps"),
        F.expr("avg(pnl) AS mean_pnl"),
        F.expr("stddev_samp(pnl) AS std_pnl"),
        F.expr("avg(sharpe) AS mean_sharpe"),
        F.expr("avg(fill_rate) AS mean_fill_rate"),
        F.expr("avg(max_dd) AS mean_max_dd"),
        F.expr("max(pnl) AS best_pnl"),
        F.expr("min(pnl) AS worst_pnl"),
    ]


def log_report(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate episode log lines into one summary row per experiment."""
    log_lines = with_run_columns(
        clean_log_lines(logs, "episode_length"), runs, "experiment_id"
    )
    return log_lines.groupBy("experiment_id").agg(*log_summary("run_id"))
