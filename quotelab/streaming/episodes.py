"""Streaming episode log for running agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelab.functions.stats import pooled_variance, expanding_window, weighted_mean
from quotelab.operators.joins import lookup
from quotelab.operators.runs import (
    IS_EPISODE_END,
    EPISODE_KEY,
    HAS_FILL,
    STEP_KEY,
    episode_window,
)
from quotelab.operators.series import Series, running_sum
from quotelab.session import cached
from quotelab.sources import schemas
from quotelab.sources.store import Draft
from quotelab.streaming.runner import TriggerSettings, commit_batches

RUN_EPISODES = Series(["run_id"], ["episode"], slice_width=65_536)
METRIC_EXPRS = [
    "pnl",
    "mean_inventory",
    "inv_var",
    "fill_steps / episode_length AS fill_rate",
    "max_dd",
    "total_trades",
]


def stream_episode_log(
    spark: SparkSession,
    steps: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Append a numbered row to the CSV dataset `log` whenever a run completes an episode.

    Each run's steps must arrive in order. The only state per run is its latest episode summary, stored in `latest`.
    An incomplete episode is discarded when the next one starts, and steps after an episode's end are ignored.
    """
    return commit_batches(
        pace.read(spark, steps, schemas.STEP_TRACES), output, _append_episode_log, pace
    )


def _to_partial_summaries(steps: DataFrame) -> DataFrame:
    """Convert each step to a single-step partial summary so it can be merged with stored summaries."""
    return steps.selectExpr(
        *STEP_KEY,
        f"{IS_EPISODE_END} AS closed",
        "1L AS episode_length",
        "cum_pnl AS pnl",
        "cum_pnl AS peak",
        "0D AS max_dd",
        "inventory AS mean_inventory",
        "0D AS inv_var",
        f"bigint({HAS_FILL}) AS fill_steps",
        "bigint(filled_bid + filled_ask) AS total_trades",
    )


def _merge_partial_summaries(partials: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per episode, up to and including its first terminal step."""
    cumulative_window = expanding_window(episode_window())
    prior_end_count = F.count_if("closed").over(cumulative_window) - F.col(
        "closed"
    ).cast("int")
    return (
        partials.withColumns(
            {
                "peak": F.max("peak").over(cumulative_window),
                "closes_before": prior_end_count,
            }
        )
        .where("closes_before = 0")
        .groupBy(*EPISODE_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("t", "closed", "peak", "lines_before")
            ],
            *[
                F.sum(name).alias(name)
                for name in ("episode_length", "fill_steps", "total_trades")
            ],
            F.expr("max_by(pnl, t) AS pnl"),
            F.expr("max(greatest(max_dd, peak - pnl)) AS max_dd"),
            weighted_mean("mean_inventory", "episode_length").alias("mean_inventory"),
            pooled_variance("episode_length", "mean_inventory", "inv_var").alias(
                "inv_var"
            ),
        )
    )


def _append_episode_log(steps: DataFrame, draft: Draft) -> None:
    partials = _to_partial_summaries(steps).withColumn(
        "lines_before", F.lit(0).cast("bigint")
    )
    if "latest" in draft:
        stored_summaries = draft.read("latest").join(
            steps.select("run_id").distinct(), "run_id", "left_semi"
        )
        run_progress = stored_summaries.selectExpr(
            "run_id", "episode + int(closed) AS open_from", "log_no"
        )
        new_partials = lookup(
            partials, run_progress, ["run_id"], ["episode"], "left"
        ).where("(episode < open_from) IS NOT TRUE")
        partials = new_partials.unionByName(
            stored_summaries.where("NOT closed"), allowMissingColumns=True
        )
        partials = partials.withColumn("lines_before", F.expr("coalesce(log_no, 0)"))
    numbered_summaries = RUN_EPISODES.scan(
        _merge_partial_summaries(partials), new_lines=running_sum("bigint(closed)")
    )
    summaries = numbered_summaries.selectExpr(
        "* EXCEPT (lines_before, new_lines)", "lines_before + new_lines AS log_no"
    )
    with cached(summaries):
        draft.append(
            "log",
            summaries.where("closed").selectExpr(
                *EPISODE_KEY, "log_no", "episode_length", *METRIC_EXPRS
            ),
            "csv",
        )
        latest_summaries = summaries.groupBy("run_id").agg(
            F.expr("max_by(struct(*), episode) AS summary")
        )
        draft.upsert("latest", latest_summaries.select("summary.*"), ["run_id"])
