"""Keys and ordering for logged steps, and helpers for joining them to run metadata."""

from pyspark.sql import DataFrame, Window, WindowSpec

from quotelab.operators.joins import lookup
from quotelab.operators.series import Series

EPISODE_KEY = ["run_id", "episode"]
STEP_KEY = [*EPISODE_KEY, "t"]
EPISODE_LENGTH = 1000

# An episode is bounded by its time limit, so it fits in a task. Runs are unbounded, so they are sliced by episode.
RUN_STEPS = Series(["run_id"], ["episode", "t"], slice_width=64)

HAS_FILL = "(filled_bid + filled_ask > 0)"
IS_EPISODE_END = "(is_terminated OR is_truncated)"
TRADED_QTY = "(fill_qty * (filled_bid + filled_ask))"


def episode_window() -> WindowSpec:
    return Window.partitionBy(*EPISODE_KEY).orderBy("t")


def select_run_columns(runs: DataFrame, *names: str) -> DataFrame:
    """Select `run_id` and the named columns, converting `agent` to upper case.

    Reports that first aggregate each run to a few rows can join the result directly, as the join key is not skewed.
    """
    return runs.selectExpr(
        "run_id",
        *["upper(agent) AS agent" if name == "agent" else name for name in names]
    )


def with_run_columns(df: DataFrame, runs: DataFrame, *names: str) -> DataFrame:
    """Add run columns to steps or episodes using a skew-tolerant join. Rows with no matching run are dropped."""
    return lookup(
        df, select_run_columns(runs, *names), ["run_id"], spread_by=["episode"]
    )
