"""Quote and fill metrics computed from agents' step logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.quotes import SIDES
from quotelab.functions.stats import weighted_mean
from quotelab.functions.variants import explode_variants
from quotelab.operators.distributions import density_histogram
from quotelab.operators.runs import STEP_KEY, select_run_columns


def fill_events(steps: DataFrame) -> DataFrame:
    """Return one row per filled side, with its signed quantity and edge relative to the step's midprice."""
    sides = explode_variants(
        {
            "side": side,
            "filled": F.col(f"filled_{side}"),
            "signed_qty": sign * F.col("fill_qty"),
            "quote": F.col(f"{side}_quote"),
            "exec_price": F.col(f"exec_{side}"),
        }
        for side, sign in SIDES.items()
    )
    return (
        steps.where("filled_bid = 1 OR filled_ask = 1")
        .select(*STEP_KEY, "mid", sides)
        .where("filled = 1")
        .selectExpr("* EXCEPT (mid, filled)", "signed_qty * (mid - exec_price) AS edge")
    )


def quote_gaps(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare quotes to the best bid and ask per agent and symbol, and add the latest run's final inventory and PnL."""
    metrics = {
        "mean_bid": "bid_quote",
        "mean_ask": "ask_quote",
        "agent_spread": "ask_quote - bid_quote",
        "market_spread": "spread",
        "bid_gap": "bid_quote - (mid - spread / 2)",
        "ask_gap": "ask_quote - (mid + spread / 2)",
    }
    run_stats = steps.groupBy("run_id").agg(
        F.expr("count(*) AS steps"),
        *[F.expr(f"avg({expr}) AS {name}") for name, expr in metrics.items()],
        F.expr("max(struct(episode, t, inventory, cum_pnl)) AS last_step"),
    )
    last_step = F.expr("max_by(last_step, struct(started_at, run_id))")
    return (
        run_stats.join(
            select_run_columns(runs, "agent", "symbol", "started_at"), "run_id"
        )
        .groupBy("agent", "symbol")
        .agg(
            F.sum("steps").alias("steps"),
            *[weighted_mean(name, "steps").alias(name) for name in metrics],
            last_step["inventory"].alias("final_inventory"),
            last_step["cum_pnl"].alias("final_pnl"),
        )
    )


def offset_histograms(steps: DataFrame, runs: DataFrame, bins: int = 20) -> DataFrame:
    """Compute density histograms of each agent's bid and ask offsets."""
    sides = explode_variants(
        {"side": side, "offset": F.col(f"{side}_off")} for side in SIDES
    )
    counts = (
        steps.select("run_id", sides)
        .groupBy("run_id", "side", "offset")
        .agg(F.count("*").alias("steps"))
    )
    agent_counts = counts.join(select_run_columns(runs, "agent"), "run_id")
    return density_histogram(
        agent_counts, ["agent", "side"], "offset", "steps", bins
    ).drop("upper_edge")
