"""Calibrate the exponential fill model per symbol.

Spark first aggregates each symbol's rows into a summary whose size is independent of the row count. The models
are then fitted to those summaries, in parallel across symbols.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.stats import share
from quotelab.operators.joins import lookup
from quotelab.operators.orders import get_labelled_orders
from quotelab.session import materialize

# Distances are bucketed into 19 bins of width 0.5.
BIN_WIDTH = 0.5
NUM_BINS = 19
MIN_RATE = 1e-6

# Parameter bounds for the curve fitted to replay rates.
RATE_ALPHA_BOUNDS = (0.1, 1.0)
RATE_BETA_BOUNDS = (0.1, 2.0)
SEARCH_POINTS = 400

# Parameter bounds for the model fitted to order outcomes.
ORDER_ALPHA_BOUNDS = (0.1, 0.999)
ORDER_BETA_BOUNDS = (0.1, 5.0)
ORDER_VOL_PENALTY_BOUNDS = (0.0, 5.0)

# Orders are bucketed into log-scale cells 2% wide in distance and volatility, both measured from -1e-4. Within the
# bounds above, the exponent varies by at most 2% inside a cell, which changes the log loss by less than 5.2e-5.
CELL_GROWTH = 0.02
CELL_ORIGIN = 1e-4


def fill_rates_by_distance(replay: DataFrame, tick_size: float = 0.01) -> DataFrame:
    """Compute, per symbol and distance bin, how often the best quotes were that many ticks beyond the midprice."""

    def bin_index(price_diff: str) -> Column:
        return (
            F.rint(F.greatest(F.expr(price_diff) / tick_size, F.lit(0.0))) / BIN_WIDTH
        )

    def count_by_bin(side: str) -> Column:
        return F.expr(
            f"array({', '.join(f'count_if({side} = {i})' for i in range(NUM_BINS))}) AS {side}s"
        )

    binned = replay.select(
        "symbol",
        bin_index("best_bid - midprice").alias("bid"),
        bin_index("midprice - best_ask").alias("ask"),
    )
    return (
        binned.groupBy("symbol")
        .agg(F.count("*").alias("size"), count_by_bin("bid"), count_by_bin("ask"))
        .selectExpr("*", "posexplode(bids) AS (bin, count_bid)")
        .selectExpr(
            "symbol",
            f"bin * {BIN_WIDTH}D AS distance",
            "count_bid",
            "asks[bin] AS count_ask",
            "count_bid / size AS rate_bid",
            "count_ask / size AS rate_ask",
        )
    )


def fit_rate_curves(rates: DataFrame) -> DataFrame:
    """Fit `alpha * exp(-beta * distance)` to the bid and ask rates, regularising alpha towards the bid hit rate."""

    @F.pandas_udf("alpha double, beta double, loss double")
    def fit(
        distances: pd.Series, bid_rates: pd.Series, ask_rates: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(_grid_search_curve, distances, bid_rates, ask_rates),
            columns=["alpha", "beta", "loss"],
        )

    return (
        rates.groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance, rate_bid, rate_ask))) AS curve"
            )
        )
        .withColumn("fit", fit("curve.distance", "curve.rate_bid", "curve.rate_ask"))
        .selectExpr(
            "symbol",
            "fit.alpha",
            "fit.beta",
            "curve[0].rate_bid AS hit_rate_bid",
            "curve[0].rate_ask AS hit_rate_ask",
            "fit.alpha AS model_hit_rate",
            "fit.loss",
        )
    )


def _grid_search_curve(
    distance: np.ndarray, bid: np.ndarray, ask: np.ndarray
) -> tuple[float, float, float]:
    """Run a coarse-to-fine grid search over beta. The loss is quadratic in alpha, so alpha has a closed form."""
    lower, upper = RATE_BETA_BOUNDS
    for _ in range(2):
        beta = np.linspace(lower, upper, SEARCH_POINTS)
        decay = np.exp(-np.outer(beta, distance))
        alpha = ((decay * (bid + ask)).mean(axis=1) + bid[0]) / (
            2 * (decay**2).mean(axis=1) + 1
        )
        alpha = alpha.clip(*RATE_ALPHA_BOUNDS)
        predicted = alpha[:, None] * decay
        loss = ((predicted - bid) ** 2 + (predicted - ask) ** 2).mean(axis=1) + (
            alpha - bid[0]
        ) ** 2
        best_idx = loss.argmin()
        lower = beta[max(best_idx - 1, 0)]
        upper = beta[min(best_idx + 1, SEARCH_POINTS - 1)]
    return alpha[best_idx], beta[best_idx], loss[best_idx]


def fit_log_linear(orders: DataFrame) -> DataFrame:
    """Regress each bin's log fill rate on its distance. Requires at least two bins; parameters are unbounded."""
    log_rates = (
        get_labelled_orders(orders.where(F.col("distance") < NUM_BINS * BIN_WIDTH))
        .groupBy(
            "symbol", F.expr(f"floor(distance / {BIN_WIDTH}D) * {BIN_WIDTH}D AS x")
        )
        .agg(
            F.count("*").alias("orders"),
            F.log(F.greatest(share("filled"), F.lit(MIN_RATE))).alias("y"),
        )
    )
    return log_rates.groupBy("symbol").agg(
        F.expr("sum(orders) AS order_count"),
        F.expr("int(count(*)) AS bins"),
        F.expr("exp(regr_intercept(y, x)) AS alpha"),
        F.expr("regr_slope(y, x) AS slope"),
        F.expr("-regr_slope(y, x) AS beta"),
    )


def fit_fill_probability(orders: DataFrame) -> DataFrame:
    """Fit `alpha * exp(-beta * distance - vol_penalty * volatility)` to outcomes by maximum likelihood.

    The optimiser runs on each symbol's pre-aggregated cells, so its iterations never rescan the orders. The
    reported log loss is exact because it is computed over the unbucketed orders.
    """

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, *_fit_max_likelihood(cells)]])

    outcomes = get_labelled_orders(orders.where("volatility >= 0")).groupBy(
        "symbol", "distance", "volatility", "filled"
    )
    outcomes = materialize(outcomes.agg(F.count("*").alias("orders")), "fill-outcomes")
    feature_cols = ("distance", "volatility")
    cell_keys = [
        F.floor(F.log(F.col(name) + CELL_ORIGIN) / CELL_GROWTH).alias(f"{name}_cell")
        for name in feature_cols
    ]
    centroids = [
        F.expr(f"sum(orders * {name}) / sum(orders) AS {name}") for name in feature_cols
    ]
    fitted_params = (
        outcomes.groupBy("symbol", "filled", *cell_keys)
        .agg(F.sum("orders").alias("orders"), *centroids)
        .groupBy("symbol")
        .applyInPandas(
            fit, "symbol string, alpha double, beta double, vol_penalty double"
        )
    )
    param_cols = ["alpha", "beta", "vol_penalty"]
    return (
        lookup(
            outcomes,
            materialize(fitted_params, "fill-parameters"),
            ["symbol"],
            spread_by=feature_cols,
        )
        .withColumn(
            "log_chance",
            F.expr("ln(alpha) - beta * distance - vol_penalty * volatility"),
        )
        .groupBy("symbol", *param_cols)
        .agg(
            F.expr("sum(orders) AS order_count"),
            F.expr("sum(orders * int(filled)) / sum(orders) AS observed_rate"),
            F.expr(
                "-sum(orders * if(filled, log_chance, ln(-expm1(log_chance)))) / sum(orders) AS log_loss"
            ),
        )
        .select("symbol", "order_count", "observed_rate", *param_cols, "log_loss")
    )


def _fit_max_likelihood(cells: pd.DataFrame) -> tuple[float, float, float]:
    """Minimise the log loss with a bounded Newton's method. The loss is convex in (ln alpha, beta, vol_penalty)."""
    design_matrix = np.column_stack(
        [np.ones(len(cells)), -cells["distance"], -cells["volatility"]]
    )
    weights = (cells["orders"] / cells["orders"].sum()).to_numpy()
    filled = cells["filled"].to_numpy()
    lower, upper = np.array(
        [np.log(ORDER_ALPHA_BOUNDS), ORDER_BETA_BOUNDS, ORDER_VOL_PENALTY_BOUNDS]
    ).T

    def log_loss(params: np.ndarray) -> float:
        log_prob = design_matrix @ params
        return -weights @ np.where(filled, log_prob, np.log(-np.expm1(log_prob)))

    params = (lower + upper) / 2
    for _ in range(200):
        log_prob = design_matrix @ params
        odds = np.where(filled, 0.0, -np.exp(log_prob) / np.expm1(log_prob))
        gradient = design_matrix.T @ (weights * (odds - filled))
        hessian = design_matrix.T * (weights * odds * (1 + odds)) @ design_matrix
        step = _bounded_newton_step(gradient, hessian, lower - params, upper - params)
        if gradient @ step > -1e-13:
            break
        current_loss = log_loss(params)
        while log_loss(params + step) > current_loss + 0.25 * gradient @ step + 1e-15:
            step /= 2
        params = (params + step).clip(lower, upper)
    return float(np.exp(params[0]).clip(*ORDER_ALPHA_BOUNDS)), params[1], params[2]


def _bounded_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Minimise the box-constrained quadratic model by trying each parameter free and fixed at either bound."""
    hessian = hessian + np.diag(1e-9 * np.diag(hessian) + 1e-12)
    candidates = [np.zeros_like(gradient)]
    for active_set in itertools.product((-1, 0, 1), repeat=len(gradient)):
        is_free = np.equal(active_set, 0)
        step = np.where(is_free, 0.0, np.where(np.less(active_set, 0), lower, upper))
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], -(gradient + hessian @ step)[is_free]
        )
        candidates.append(step.clip(lower, upper))
    return min(candidates, key=lambda step: gradient @ step + step @ hessian @ step / 2)
