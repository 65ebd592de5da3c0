"""Performance reports for episodes, runs and agents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import behaviour, experiments, performance
from quotelab.operators.experiments import DEFAULT_SEEDS
from quotelab.operators.performance import Targets
from quotelab.operators.runs import STEP_KEY
from quotelab.session import fan_out, materialize, scratch_path, create_small_df
from quotelab.sources import files, schemas
from quotelab.sources.store import Store
from quotelab.sources.tables import read_table, read_tables, table_path, table_paths


def publish_runs(spark: SparkSession, steps: str, output: str) -> DataFrame:
    """Upsert each run's `metrics` as JSON and its `trace` as CSV, keyed and partitioned by `run_id`."""
    trace_df = spark.read.schema(schemas.STEP_TRACES).parquet(steps)
    metrics = materialize(performance.run_metrics(trace_df), "run-metrics")
    sorted_df = trace_df.hint("rebalance", "run_id").sortWithinPartitions(*STEP_KEY)
    with Store(spark, output).commit() as draft:
        draft.upsert(
            "trace",
            sorted_df,
            ["run_id"],
            "csv",
            partition_by=["run_id"],
            keys_from="metrics",
        )
        draft.upsert(
            "metrics",
            fan_out(metrics, "run_id"),
            ["run_id"],
            "json",
            partition_by=["run_id"],
        )
    return metrics


def check_targets(
    spark: SparkSession,
    steps: str,
    runs: str,
    summary: str,
    targets: Targets = Targets(),
) -> DataFrame:
    """Check each traced run against the targets and append the results to a CSV summary."""
    trace_df = spark.read.schema(schemas.STEP_TRACES).parquet(steps)
    runs_df = spark.read.schema(schemas.STRATEGY_RUNS).parquet(runs)
    check_results = materialize(
        performance.target_check(trace_df, runs_df, targets), "verdicts"
    )
    files.append_csv(check_results, summary, check_results.columns)
    return check_results


def summarise_trace_files(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV traces and report each run's final result, inventory range, fills and rewards."""
    return performance.trace_summary(
        files.reader(spark, "csv", schemas.STEP_TRACES).load(source)
    )


def read_result_seeds(
    spark: SparkSession, results: str, default: Sequence[int] = DEFAULT_SEEDS
) -> DataFrame:
    """Return the distinct seeds in a CSV table's `seed` or `trial` column, aliased as `trial`.

    `results` is a CSV file or folder, or the output folder of a job that writes `results`. Falls back to the `default`
    seeds if the path does not exist.
    """
    store = Store(spark, results)
    if not store.folder.exists(""):
        return create_small_df(
            spark, [{"trial": seed} for seed in set(default)], "trial int"
        )
    results_df = (
        store.read("results")
        if "results" in store
        else spark.read.csv(results, **files.CSV_READ_OPTIONS, multiLine=True)
    )
    return results_df.select(
        F.col("seed" if "seed" in results_df.columns else "trial")
        .cast("int")
        .alias("trial")
    ).distinct()


def _read_selected_traces(
    spark: SparkSession,
    steps: str,
    runs: str,
    seeds: Sequence[int],
    episodes: Sequence[int],
    results: str | None,
) -> tuple[DataFrame, DataFrame]:
    trace_df = spark.read.schema(schemas.STEP_TRACES).parquet(steps)
    runs_df = spark.read.schema(schemas.STRATEGY_RUNS).parquet(runs)
    if results:
        runs_df = runs_df.join(read_result_seeds(spark, results), "trial", "left_semi")
    if seeds:
        runs_df = runs_df.where(F.col("trial").isin(*seeds))
    return (
        trace_df.where(F.col("episode").isin(*episodes)) if episodes else trace_df
    ), runs_df


def report_equity_curves(
    spark: SparkSession,
    steps: str,
    runs: str,
    seeds: Sequence[int] = (),
    episodes: Sequence[int] = (),
    results: str | None = None,
) -> DataFrame:
    """Return mean PnL and inventory by step for each agent and seed, optionally filtered by `seeds` and `episodes`.

    `results` is the path of a CSV results table. If set, only its seeds are included, or the default seeds
    (11, 23 and 37) if the table does not exist.
    """
    return performance.equity_curves(
        *_read_selected_traces(spark, steps, runs, seeds, episodes, results)
    )


def report_episode_curves(
    spark: SparkSession,
    steps: str,
    runs: str,
    seeds: Sequence[int] = (),
    episodes: Sequence[int] = (),
    results: str | None = None,
) -> DataFrame:
    """Return each episode's equity curve with the mean for its agent and seed. Options match `report_equity_curves`."""
    return performance.episode_curves(
        *_read_selected_traces(spark, steps, runs, seeds, episodes, results)
    )


def backtest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each backtest run."""
    return publish_runs(
        spark, table_path(data_dir, "step_traces"), scratch_path(spark, "run-outputs")
    )


def evaluation_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics and whether they meet the PnL, Sharpe and inventory targets."""
    inputs = table_paths(data_dir, "step_traces", "strategy_runs")
    return check_targets(spark, *inputs, scratch_path(spark, "target-summary"))


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged episode's result, return, fill rate, reward and drawdowns."""
    episodes = performance.episode_results(read_table(spark, data_dir, "step_traces"))
    return episodes.drop("inventory_mean", "inventory_var", "inventory_peak")


def episode_fee_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged episode's trades, fees, captured spread and PnL net of fees."""
    return performance.fee_ledger(read_table(spark, data_dir, "step_traces"))


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by mean episode PnL."""
    return performance.leaderboard(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def equity_curve_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one equity curve per agent and seed, with mean PnL and inventory by step."""
    return performance.equity_curves(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def seed_episode_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's equity curve with its seed's mean, for the seeds in the multi-seed experiment results."""
    seed_results = experiments.seed_results(
        *read_tables(spark, data_dir, "strategy_runs", "episode_logs")
    )
    results_path = scratch_path(spark, "seed-results")
    if not seed_results.isEmpty():
        files.append_csv(seed_results, results_path)
    return report_episode_curves(
        spark,
        *table_paths(data_dir, "step_traces", "strategy_runs"),
        results=results_path
    )


def agent_step_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's agents by step, including the network's margin over the best baseline."""
    return performance.compare_agents(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def quote_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's quotes with the best bid and ask, per symbol."""
    return behaviour.quote_gaps(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def action_offset_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of each agent's bid and ask offsets."""
    return behaviour.offset_histograms(
        *read_tables(spark, data_dir, "step_traces", "strategy_runs")
    )


def trace_fill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per logged fill, with its signed quantity and its edge over the midprice."""
    return behaviour.fill_events(read_table(spark, data_dir, "step_traces"))
