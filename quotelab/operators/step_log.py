"""Convert back-test traces to the `step_traces` and `strategy_runs` table schemas."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quotes
from quotelab.functions.quotes import SIDES, Action

PASSTHROUGH_COLUMNS = [*Action._fields, "exec_bid", "exec_ask", "inventory", "reward"]

# Trace columns required by `as_logged_steps`.
INPUT_COLUMNS = [
    *PASSTHROUGH_COLUMNS,
    "mid_after",
    "spread_after",
    "vol_after",
    "filled_bid",
    "filled_ask",
    "qty",
    "pnl",
    "stopped",
    "done",
]


def as_logged_steps(trace: DataFrame, seed: int) -> DataFrame:
    """Convert a trace to logged steps with the post-step market state and the new action's quote prices.

    Retains `agent` and `symbol`. Every episode is either terminated by a risk stop or truncated at its last tick.
    """
    mid = F.col("mid_after")
    spread = F.col("spread_after")
    quote_prices = {
        f"{side}_quote": quotes.quote_price(
            sign, mid, spread, quotes.distance(F.col(f"{side}_off"))
        )
        for side, sign in SIDES.items()
    }
    return trace.withColumns(quote_prices).selectExpr(
        f"xxhash64(agent, symbol, {seed}) AS run_id",
        "agent",
        "symbol",
        "episode",
        "t",
        *[f"{name}_after AS {name}" for name in ("mid", "spread", "vol")],
        *PASSTHROUGH_COLUMNS,
        *quote_prices,
        *[f"int(filled_{side}) AS filled_{side}" for side in SIDES],
        "if(filled_bid OR filled_ask, qty, 0D) AS fill_qty",
        "pnl AS cum_pnl",
        "stopped AS is_terminated",
        "done AND NOT stopped AS is_truncated",
    )


def as_runs(
    steps: DataFrame, seed: int, config_text: str, started_at: datetime
) -> DataFrame:
    """Build one row per run from the output of `as_logged_steps`. Runs on the same symbol share an experiment ID."""
    return steps.where("episode = 0 AND t = 0").select(
        "run_id",
        F.xxhash64("symbol").alias("experiment_id"),
        F.lit("compare").alias("kind"),
        "agent",
        F.lit(seed).alias("trial"),
        "symbol",
        F.lit(started_at).alias("started_at"),
        F.lit(config_text).alias("config_text"),
    )
