"""What-if analysis on logged steps. Actions are fixed, so only column expressions and window functions are needed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions import quotes
from quotelab.functions.draws import PortableRandomGenerator
from quotelab.functions.quotes import SIDES, Action, Agent, State
from quotelab.functions.rewards import StepOutcome
from quotelab.functions.stats import diff_from_previous, sharpe, expanding_window
from quotelab.functions.strategies import AvellanedaStoikov
from quotelab.functions.variants import explode_variants
from quotelab.functions.volatility import Z_WINDOW, with_z_score
from quotelab.operators.runs import (
    EPISODE_KEY,
    EPISODE_LENGTH,
    RUN_STEPS,
    STEP_KEY,
    with_run_columns,
    episode_window,
)
from quotelab.settings import PLAIN, MarketSettings

REPLAY_COLUMNS = ["filled_bid", "filled_ask", "inventory", "cash", "pnl", "stopped"]


def _logged_state() -> State:
    return State(
        F.col("mid"), F.col("spread"), F.col("inventory"), F.col("t") / EPISODE_LENGTH
    )


def _action_columns(action: Action) -> dict[str, Column]:
    return {name: F.lit(value).cast("int") for name, value in action._asdict().items()}


def _order_columns(action: Column, market: Column) -> list[Column]:
    """Build the bid price, ask price and quantity columns from an action struct and a market struct."""
    prices = [
        quotes.quote_price(
            sign,
            market["mid"],
            market["spread"],
            quotes.distance(action[f"{side}_off"]),
        )
        for side, sign in SIDES.items()
    ]
    values = [*prices, quotes.quantity(action["size_idx"])]
    return [
        value.alias(name)
        for name, value in zip(("bid_price", "ask_price", "qty"), values)
    ]


def _lag_by_steps(names: Sequence[str], offset: int) -> Column:
    """Return a struct of the named columns at step `t - offset`, or null if that step is missing from the log."""
    return F.first(F.struct(*names)).over(
        episode_window().rangeBetween(-offset, -offset)
    )


def strategy_quotes(steps: DataFrame, strategies: Mapping[str, Agent]) -> DataFrame:
    """Compute each strategy's quotes for every logged state."""
    state = _logged_state()
    variants = explode_variants(
        {"strategy": name, **_action_columns(agent(state))}
        for name, agent in strategies.items()
    )
    order_cols = _order_columns(F.struct(*Action._fields), F.struct("mid", "spread"))
    return steps.select(*STEP_KEY, "mid", "spread", variants).select(
        *STEP_KEY, "strategy", *Action._fields, *order_cols
    )


def reservation_quotes(
    steps: DataFrame, strategy: AvellanedaStoikov = AvellanedaStoikov()
) -> DataFrame:
    """Compute the reservation price, optimal spread and resulting action for every logged state."""
    state = _logged_state()
    columns = {
        "reservation": strategy.reservation(state),
        "optimal_spread": strategy.optimal_spread(state),
        **_action_columns(strategy(state)),
    }
    return steps.select(
        *STEP_KEY, *[value.alias(name) for name, value in columns.items()]
    )


def align_with_latency(steps: DataFrame, latency: int = 2) -> DataFrame:
    """Return the delayed action that reaches the market at each step and the number of actions still in flight."""
    lagged_df = steps.select(
        *STEP_KEY,
        _lag_by_steps(["t", *Action._fields], latency + 1).alias("action"),
        _lag_by_steps(["mid", "spread"], 1).alias("market"),
        F.count("*")
        .over(episode_window().rangeBetween(-latency, 0))
        .cast("int")
        .alias("pending"),
    )
    action = F.expr("if(market IS NULL, NULL, action)")
    return lagged_df.select(
        *STEP_KEY,
        action["t"].alias("decided_t"),
        *_order_columns(action, F.col("market")),
        "pending",
    )


def replay_actions(
    steps: DataFrame,
    latencies: Sequence[int],
    settings: MarketSettings = PLAIN,
    seed: int = 42,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Replay the logged actions at each latency, up to and including the first step that breaches a risk limit.

    An action executes against the market state logged one step before execution. All latencies share the same random
    draws and a single shuffle. A fill moves the next midprice against the agent. Volatility stays as logged, so fills
    are independent of each other.
    """
    rng = PortableRandomGenerator(seed, *STEP_KEY)
    slippage_draws = {
        side: rng.normal(side) if settings.slippage else F.lit(0.0) for side in SIDES
    }
    lagged_df = steps.select(
        *STEP_KEY,
        "mid",
        "vol",
        _lag_by_steps(["mid", "spread", "vol"], 1).alias("market"),
        *[
            _lag_by_steps(Action._fields, latency + 1).alias(f"action_{latency}")
            for latency in latencies
        ],
    ).select(
        "*",
        *[rng.unit(side).alias(f"{side}_draw") for side in SIDES],
        *[draw.alias(f"{side}_slip") for side, draw in slippage_draws.items()],
    )
    variants = explode_variants(
        {"latency": latency, "action": F.col(f"action_{latency}")}
        for latency in latencies
    )
    action, market = F.col("action"), F.col("market")
    replay_window = Window.partitionBy(*EPISODE_KEY, "latency").orderBy("t")
    fills = {}
    cash_flows = {}
    price_impact = F.lit(0.0)
    for side, sign in SIDES.items():
        distance = quotes.distance(action[f"{side}_off"])
        fill_prob = settings.fill_model(distance, market["vol"])
        fills[f"filled_{side}"] = (
            action.isNotNull()
            & market.isNotNull()
            & (F.col(f"{side}_draw") < fill_prob)
        )
        shift = -sign * settings.adverse_shift * quotes.proximity(distance)
        price_impact = F.when(F.col(f"filled_{side}"), shift).otherwise(price_impact)
        slippage = sign * settings.slippage * market["vol"] * F.col(f"{side}_slip")
        cash_flows[f"{side}_flow"] = (
            -(sign + settings.fee_rate)
            * F.col("qty")
            * (F.col(f"{side}_price") - slippage)
        )

    orders = lagged_df.select("*", variants).withColumns(fills)
    if settings.adverse_shift:
        shifted_market = market.withField(
            "mid", market["mid"] + F.lag(price_impact).over(replay_window)
        )
        orders = orders.withColumn("market", shifted_market).withColumn(
            "mid", F.col("mid") + price_impact
        )
    inventory = F.sum(F.expr("if(filled_bid, qty, 0D) - if(filled_ask, qty, 0D)")).over(
        expanding_window(replay_window)
    )
    cash = F.sum(
        F.expr("if(filled_bid, bid_flow, 0D) + if(filled_ask, ask_flow, 0D)")
    ).over(expanding_window(replay_window))
    return (
        orders.select("*", *_order_columns(action, market))
        .withColumns(cash_flows)
        .withColumns({"inventory": inventory, "cash": cash})
        .withColumn("pnl", F.expr("cash + inventory * mid"))
        .withColumn(
            "stopped", settings.limits.breached(F.col("inventory"), F.col("pnl"))
        )
        .withColumn(
            "over",
            F.max("stopped").over(
                replay_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("over IS NOT TRUE")
        .select(*STEP_KEY, "latency", *REPLAY_COLUMNS, *extra_cols)
    )


def rewarded_replay(
    steps: DataFrame, settings: MarketSettings, seed: int = 42
) -> DataFrame:
    """Run `replay_actions` at the configured latency, adding the shifted post-step `mid`, `vol_z` and `reward`."""
    extra_cols = ["mid", "vol", "qty", "bid_flow", "ask_flow"]
    replay_df = replay_actions(steps, [settings.latency], settings, seed, extra_cols)
    replay_window = Window.partitionBy(*EPISODE_KEY, "latency").orderBy("t")
    mid_notional = F.expr("coalesce(qty, 0) * mid")
    edges = []
    for side, sign in SIDES.items():
        fill_notional = -F.col(f"{side}_flow") / (sign + settings.fee_rate)
        edges.append(
            F.when(
                F.col(f"filled_{side}"), sign * (mid_notional - fill_notional)
            ).otherwise(0.0)
        )
    outcome_cols = {
        "pnl_change": diff_from_previous("pnl", replay_window),
        "traded_value": mid_notional * F.expr("int(filled_bid) + int(filled_ask)"),
        "spread_captured": edges[0] + edges[1],
    }
    scored_df = RUN_STEPS.fitted(steps).rolling(
        replay_df.withColumns(outcome_cols),
        Z_WINDOW - 1,
        lambda df, window: with_z_score(df, "vol", window),
    )
    reward = settings.reward(*map(F.col, StepOutcome._fields))
    return scored_df.select(
        *STEP_KEY, *REPLAY_COLUMNS, "mid", "vol_z", reward.alias("reward")
    )


def sweep_latencies(
    steps: DataFrame, runs: DataFrame, latencies: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Replay the logged actions at each latency and aggregate performance metrics per agent and latency."""
    episodes = (
        replay_actions(steps, latencies)
        .groupBy(*EPISODE_KEY, "latency")
        .agg(
            F.expr("count(*) AS steps"),
            F.expr("count_if(filled_bid) + count_if(filled_ask) AS fills"),
            F.expr("max(stopped) AS stopped"),
            F.expr("max_by(pnl, t) AS pnl"),
        )
    )
    return (
        with_run_columns(episodes, runs, "agent")
        .groupBy("agent", "latency")
        .agg(
            F.expr("count(*) AS episodes"),
            F.expr("sum(steps) AS total_steps"),
            F.expr("sum(fills) AS fills"),
            F.expr("count_if(stopped) AS stopped_episodes"),
            F.expr("avg(pnl) AS mean_pnl"),
            F.expr("stddev_pop(pnl) AS std_pnl"),
            sharpe("pnl").alias("sharpe"),
        )
    )
