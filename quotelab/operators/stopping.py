"""Early-stopping rules and decay schedules, applied to policy update logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.elementwise import Values
from quotelab.functions.values import nan_to_null
from quotelab.operators.joins import lookup
from quotelab.operators.series import POSITION, Series, running_max

UPDATES = Series(["run_id"], ["timesteps"], slice_width=2**24)


@dataclass(frozen=True)
class LinearDecay:
    """A schedule that interpolates linearly from `start` to `end` as progress goes from 0 to 1."""

    start: float
    end: float

    def at(self, progress: Values) -> Values:
        return self.start + (self.end - self.start) * progress


LEARNING_RATE = LinearDecay(0.0003, 0.0001)
ENTROPY_WEIGHT = LinearDecay(0.01, 0.005)


def early_stops(logs: DataFrame, patience: int = 3) -> DataFrame:
    """Return each run's early-stopping point and its best evaluation up to that point.

    A run stops when its best Sharpe ratio has not improved for `patience` consecutive evaluations.
    """

    def flag_plateau(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "stale",
            F.col("best.earliness") == F.lag("best.earliness", patience).over(window),
        )

    evaluations = logs.select(
        "run_id", "timesteps", *nan_to_null("eval_sharpe", "eval_pnl")
    )
    running_best = running_max("struct(eval_sharpe, -timesteps AS earliness, eval_pnl)")
    state_expr = f"struct(timesteps, {POSITION} + 1 AS used, best)"
    return (
        UPDATES.rolling(
            evaluations.where("eval_sharpe IS NOT NULL"),
            patience,
            flag_plateau,
            best=running_best,
        )
        .groupBy("run_id")
        .agg(
            F.expr(f"min(if(stale, {state_expr}, NULL)) AS stop"),
            F.expr(f"max({state_expr}) AS last"),
        )
        .withColumn("final", F.coalesce("stop", "last"))
        .selectExpr(
            "run_id",
            "stop.timesteps AS stop_timesteps",
            "final.used AS evaluations_used",
            "last.used - final.used AS evaluations_skipped",
            "-final.best.earliness AS best_timesteps",
            "final.best.eval_sharpe AS best_sharpe",
            "final.best.eval_pnl AS best_pnl",
        )
    )


def schedule_until_divergence(
    logs: DataFrame, runs: DataFrame, max_kl: float = 0.02, default_steps: int = 500_000
) -> DataFrame:
    """Return each run's updates up to and including the first whose KL divergence exceeds `max_kl`.

    Each row has the decayed learning rate and entropy coefficient for the next update, or nulls if the run stops.
    """
    updates = logs.select("run_id", "timesteps", *nan_to_null("kl_div")).withColumn(
        "stopped", F.coalesce(F.col("kl_div") > max_kl, F.lit(False))
    )
    stops = (
        updates.where("stopped")
        .groupBy("run_id")
        .agg(F.min("timesteps").alias("stop_at"))
    )
    run_limits = stops.join(
        runs.where("planned_steps > 0").select("run_id", "planned_steps"),
        "run_id",
        "full",
    )
    should_continue = ~F.col("stopped")
    progress = F.col("timesteps") / F.coalesce("planned_steps", F.lit(default_steps))
    return (
        lookup(updates, run_limits, ["run_id"], spread_by=["timesteps"], how="left")
        .where("stop_at IS NULL OR timesteps <= stop_at")
        .select(
            *updates.columns,
            progress.alias("progress"),
            F.when(should_continue, LEARNING_RATE.at(progress)).alias("learning_rate"),
            F.when(should_continue, ENTROPY_WEIGHT.at(progress)).alias("entropy_coef"),
        )
    )
