"""Run a job or a query: `python -m quotelab JOB --help` lists its options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelab import settings
from quotelab.plans.backtests import evaluations, scenarios, traces
from quotelab.plans.experiments import records, results
from quotelab.plans.fills import calibration
from quotelab.plans.index import QUERIES
from quotelab.plans.market import candles, health, ingest, replay, serving, sessions
from quotelab.plans.traces import performance
from quotelab.plans.training import collection, offline, online
from quotelab.session import get_session
from quotelab.sources import files, store
from quotelab.streaming import bars, episodes, orders, paper, stalls, ticks
from quotelab.streaming.runner import await_queries


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | None:
    """Run a query on a data directory, and show its first rows or write the full result to a new directory."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return _show_or_write(QUERIES[name](spark, data_dir), output, file_format)


def read(
    spark: SparkSession,
    source: str,
    dataset: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | None:
    """Show the current rows of a job's output dataset, or export them as plain files to a new directory."""
    return _show_or_write(store.Store(spark, source).read(dataset), output, file_format)


def _show_or_write(
    df: DataFrame, output: str | None, file_format: str
) -> DataFrame | None:
    if output is None:
        return df
    files.writer(df, file_format).save(output)
    return None


JOBS: list[Callable] = [
    ingest.ingest_trades,
    ingest.ingest_books,
    ingest.import_vendor_files,
    ingest.salvage_vendor_files,
    health.repair_trades,
    health.measure_gap_exposure,
    replay.build_trade_book_replay,
    replay.build_quote_replay,
    sessions.convert_sessions,
    sessions.refresh_replay,
    sessions.plan_backfill,
    candles.ingest_responses,
    candles.merge_candles,
    candles.build_candle_features,
    candles.build_candle_ticks,
    serving.shelve_feeds,
    serving.add_feed,
    serving.read_feed,
    serving.store_bucketed_bars,
    serving.join_bucketed_bars,
    calibration.calibrate_fill_model,
    calibration.learn_fill_model,
    traces.backtest_baselines,
    traces.backtest_policies,
    traces.log_backtest,
    evaluations.backtest_totals,
    evaluations.backtest_raw_feed,
    evaluations.compare_with_baselines,
    evaluations.compare_baselines,
    evaluations.evaluate_checkpoints,
    scenarios.backtest_fitted_models,
    scenarios.break_down_rewards,
    performance.publish_runs,
    performance.check_targets,
    performance.summarise_trace_files,
    performance.report_equity_curves,
    performance.report_episode_curves,
    results.report_sweeps,
    results.report_seeds,
    results.report_episode_logs,
    results.import_episode_logs,
    results.publish_manifests,
    records.flatten_reports,
    records.flatten_report_files,
    online.train_policy,
    online.train_seeds,
    online.train_risk_grid,
    online.train_symbols,
    collection.collect_rollouts,
    offline.update_policies,
    offline.fit_critic,
    ticks.stream_ticks,
    ticks.stream_volatility,
    bars.stream_quote_bars,
    bars.stream_trade_bars,
    bars.stream_replay_bars,
    orders.stream_order_executions,
    orders.stream_position_alerts,
    episodes.stream_episode_log,
    stalls.stream_stall_alerts,
    paper.stream_paper_trades,
    query,
    read,
    store.compact,
]


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    """Build the `add_argument` options for a job parameter from its type annotation."""
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if dataclasses.is_dataclass(param_type):
        return {
            "nargs": "+",
            "metavar": "FILE",
            "help": f"JSON or YAML files that adjust the {param_type.__name__}",
        }
    if param_type is bool:
        return {"action": "store_true"}
    options = {
        "required": required,
        "help": None if required else f"default: {parameter.default}",
    }
    if typing.get_origin(param_type) is Sequence:
        options["nargs"], param_type = "+", typing.get_args(param_type)[0]
    return {
        **options,
        "type": {date: date.fromisoformat, datetime: _utc_time}.get(
            param_type, param_type
        ),
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelab", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_get_argparse_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    for name, parameter in inspect.signature(job).parameters.items():
        if name in options and dataclasses.is_dataclass(parameter.default):
            options[name] = settings.load(parameter.default, *options[name])

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelab").setLevel(logging.INFO)
    match job(SparkSession.getActiveSession() or get_session(master), **options):
        case DataFrame() as df:
            df.show(truncate=40)
        case StreamingQuery() as streaming_query:
            await_queries(streaming_query)
