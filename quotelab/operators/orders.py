"""Paper-trading order analytics: fill statistics, fill model evaluation, positions and latency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.draws import RandomGenerator
from quotelab.functions.fills import (
    STANDARD_MODELS,
    ExponentialFill,
    FillModel,
    LinearFill,
)
from quotelab.functions.quotes import quote_price
from quotelab.functions.stats import share
from quotelab.functions.variants import explode_variants
from quotelab.operators.feeds import TICKS, priced_ticks
from quotelab.operators.joins import asof_join
from quotelab.operators.series import Series, latest, running_sum, upcoming
from quotelab.session import materialize

POSITION_KEY = ["run_id", "symbol"]
FEE_RATE = 0.0001

# Partial fill parameters. Exponential model: 70% of fills are complete and the rest cover 20% to 80% of the order.
# Linear model: a fill covers at least 10% of the order.
FULL_FILL_PROBABILITY = 0.7
PARTIAL_FILL_RANGE = (0.2, 0.8)
MIN_LINEAR_FILL_FRACTION = 0.1


def side_sign() -> Column:
    """Return 1 for buy orders and -1 for sell orders."""
    return F.expr("if(side = 'bid', 1, -1)")


def get_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated orders with a known outcome and a non-negative distance, for evaluating fill models."""
    labelled_orders = orders.where("filled IS NOT NULL AND distance >= 0")
    return labelled_orders.select(
        "order_id", "symbol", "distance", "volatility", "filled"
    ).distinct()


def fill_metrics(orders: DataFrame) -> DataFrame:
    """Compute order counts, fill rate, and the mean size and quoted price of fills per run and symbol."""
    return (
        orders.select("order_id", *POSITION_KEY, "filled", "qty", "price")
        .distinct()
        .groupBy(*POSITION_KEY)
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("count_if(filled) AS filled_orders"),
            F.expr("count_if(filled) / count(*) AS fill_rate"),
            F.expr("avg(coalesce(qty, 0)) FILTER (WHERE filled) AS mean_fill_size"),
            F.expr("avg(coalesce(price, 0)) FILTER (WHERE filled) AS mean_fill_price"),
        )
    )


def score_fill_models(
    orders: DataFrame, models: Mapping[str, FillModel] = STANDARD_MODELS
) -> DataFrame:
    """Compute the predicted and observed fill rates and the mean squared error per symbol and model."""
    distance = F.col("distance")
    volatility = F.expr("coalesce(volatility, 0D)")
    variants = explode_variants(
        {"model": name, "chance": model(distance, volatility)}
        for name, model in models.items()
    )
    return (
        get_labelled_orders(orders)
        .select("symbol", "filled", variants)
        .groupBy("symbol", "model")
        .agg(
            F.expr("count(*) AS order_count"),
            share("filled").alias("observed_rate"),
            F.expr("avg(chance) AS expected_rate"),
            F.expr("avg(pow(chance - int(filled), 2)) AS mean_sq_error"),
        )
    )


def partial_fills(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Compute each order's expected and sampled fill quantity under the exponential and linear models."""
    rng = RandomGenerator(seed, "order_id")
    linear_prob = LinearFill()(F.col("distance"))
    linear_frac = F.greatest(linear_prob, F.lit(MIN_LINEAR_FILL_FRACTION))
    exponential = {
        "model": "exponential",
        "fill_prob": ExponentialFill()(F.col("distance")),
        "mean_part": FULL_FILL_PROBABILITY
        + (1 - FULL_FILL_PROBABILITY) * sum(PARTIAL_FILL_RANGE) / 2,
        "part": F.when(rng.unit("whole") < FULL_FILL_PROBABILITY, 1.0).otherwise(
            rng.uniform("part", *PARTIAL_FILL_RANGE)
        ),
    }
    variants = [
        exponential,
        {
            "model": "linear",
            "fill_prob": linear_prob,
            "mean_part": linear_frac,
            "part": linear_frac,
        },
    ]
    return (
        orders.where("qty > 0 AND distance >= 0")
        .select("order_id", "qty", "distance")
        .distinct()
        .select("order_id", "qty", explode_variants(variants))
        .withColumn("draw", RandomGenerator(seed, "order_id", "model").unit("fill"))
        .selectExpr(
            "order_id",
            "model",
            "fill_prob",
            "mean_part * fill_prob * qty AS expected_qty",
            "if(draw < fill_prob, qty * part, 0D) AS filled_qty",
        )
    )


def get_valid_fills(
    orders: DataFrame, time_col: str = "ts", fee_rate: float = FEE_RATE
) -> DataFrame:
    """Return deduplicated fills that have a quantity and a price, with their inventory change, fee and cash flow."""
    return (
        orders.where("filled")
        .selectExpr(
            "order_id",
            *POSITION_KEY,
            time_col,
            "side",
            "qty",
            "coalesce(exec_price, price) AS fill_price",
        )
        .where("qty IS NOT NULL AND fill_price IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "bought": side_sign() * F.col("qty"),
                "fee": fee_rate * F.col("qty") * F.col("fill_price"),
            }
        )
        .withColumn("cash_flow", F.expr("-bought * fill_price - fee"))
        .drop("side", "qty")
    )


def with_running_positions(marked_fills: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add running `inventory`, `cash` and `pnl` after each fill, valued at its `mark`, and their pre-fill values."""
    positions = Series(POSITION_KEY, [time_col, "order_id"]).scan(
        marked_fills,
        inventory_before=running_sum("bought", own_row=False),
        cash_before=running_sum("cash_flow", own_row=False),
        mark_before=latest("mark", own_row=False),
    )
    return positions.fillna(
        0.0, ["inventory_before", "cash_before", "mark_before"]
    ).selectExpr(
        "*",
        "inventory_before + bought AS inventory",
        "cash_before + cash_flow AS cash",
        "cash + inventory * mark AS pnl",
        "cash_before + inventory_before * mark_before AS pnl_before",
    )


def position_ledger(
    orders: DataFrame, ticks: DataFrame, fee_rate: float = FEE_RATE
) -> DataFrame:
    """Return each fill with the resulting position, marked to the latest midprice or, failing that, the fill price."""
    join_inputs = get_valid_fills(orders, "ts", fee_rate), priced_ticks(ticks)
    joined_df = asof_join(
        *join_inputs, ["symbol"], "ts", "tick_id", "tick", sized_by=(orders, ticks)
    )
    marked_fills = joined_df.withColumn(
        "mark", F.expr("coalesce(tick.midprice, fill_price)")
    ).drop("tick")
    # Materialize because the position scan reads its input twice, and there are far fewer fills than ticks.
    return with_running_positions(materialize(marked_fills, "marked-fills")).selectExpr(
        "order_id",
        *POSITION_KEY,
        "ts",
        "fill_price",
        "fee",
        "inventory",
        "cash",
        "mark",
        "pnl",
        "pnl - pnl_before AS pnl_change",
    )


def adverse_selection(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute slippage and midprice drift across fills per symbol and side."""
    fills = (
        orders.where("filled")
        .select("order_id", "symbol", "ts", "side", "price", "exec_price")
        .distinct()
    )
    return (
        asof_join(
            fills,
            priced_ticks(ticks),
            ["symbol"],
            "ts",
            "tick_id",
            "earlier",
            "later",
            (orders, ticks),
        )
        .withColumn("drift", side_sign() * F.expr("later.midprice - earlier.midprice"))
        .groupBy("symbol", "side")
        .agg(
            F.expr("count(*) AS fills"),
            F.expr("count(drift) AS marked_fills"),
            F.avg(side_sign() * F.expr("exec_price - price")).alias("mean_slippage"),
            F.expr("avg(drift) AS mean_drift"),
            share("drift < 0").alias("adverse_share"),
        )
    )


def execute_after_latency(orders: DataFrame, valid_ticks: DataFrame) -> DataFrame:
    """Join deduplicated orders to their execution tick, assuming one tick of latency.

    The execution tick is the second tradable tick strictly after the order. Orders without one yet are `pending`.
    """
    next_tick = upcoming("struct(tick_id, ts, midprice, spread)", own_row=False)
    ticks_with_next = TICKS.scan(valid_ticks, successor=next_tick).select(
        "symbol", "ts", "tick_id", "successor"
    )
    joined_df = asof_join(
        orders, ticks_with_next, ["symbol"], "ts", "tick_id", after="first_tick"
    )
    exec_tick = F.col("first_tick.successor")
    return joined_df.select(
        *orders.columns,
        F.when(exec_tick.isNull(), "pending").otherwise("executed").alias("status"),
        exec_tick["tick_id"].alias("exec_tick_id"),
        exec_tick["ts"].alias("exec_ts"),
        quote_price(
            side_sign(), exec_tick["midprice"], exec_tick["spread"], F.col("distance")
        ).alias("quote_price"),
    )
