"""Tests for fill model calibration, using grid search as the reference."""

import itertools

import numpy as np
import pandas as pd
import pytest

from quotelab.operators import calibration
from quotelab.plans.fills.calibration import (
    calibrate_fill_model,
    fill_model_calibration,
    fill_probability_fit,
)
from quotelab.plans.statements import load_statement
from tests.comparison import assert_same_rows, connect_duckdb

LOW = np.array([0.1, 0.1, 0.0])
HIGH = np.array([0.999, 5.0, 5.0])


def test_fill_rate_fit_is_no_worse_than_grid_search(spark, data_dir):
    rates = (
        connect_duckdb(data_dir)
        .sql(load_statement("fill_rate_by_distance"))
        .to_arrow_table()
        .to_pandas()
        .sort_values("distance")
    )
    fits = fill_model_calibration(spark, data_dir).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(set(rates.symbol))
    for fit in fits:
        distance, bid, ask = (
            rates[rates.symbol == fit.symbol][["distance", "rate_bid", "rate_ask"]]
            .to_numpy()
            .T
        )
        alpha = np.append(np.linspace(0.1, 1, 451), fit.alpha)[:, None]
        beta = np.append(np.linspace(0.1, 2, 381), fit.beta)
        curve = alpha[:, None] * np.exp(-np.outer(beta, distance))
        loss = (
            ((curve - bid) ** 2).mean(axis=2)
            + ((curve - ask) ** 2).mean(axis=2)
            + (alpha - bid[0]) ** 2
        )
        assert 0.1 <= fit.alpha <= 1 and 0.1 <= fit.beta <= 2
        assert fit.loss == pytest.approx(loss[-1, -1]) and fit.loss <= loss.min() + 1e-9
        assert (fit.hit_rate_bid, fit.hit_rate_ask, fit.model_hit_rate) == (
            bid[0],
            ask[0],
            fit.alpha,
        )


def test_recalibrating_a_symbol_replaces_only_its_entry(spark, tmp_path):
    schema = "symbol string, midprice double, best_bid double, best_ask double"
    for name, bid in (("normal", 9.99), ("crossed", 10.02)):
        spark.createDataFrame(
            [(s, 10.0, bid, 10.01) for s in "AB"], schema
        ).write.parquet(str(tmp_path / name))
    calibrate_fill_model(spark, str(tmp_path / "normal"), str(tmp_path / "out"))
    stored_df = calibrate_fill_model(
        spark, str(tmp_path / "crossed"), str(tmp_path / "out"), symbol="B"
    )
    assert_same_rows(
        stored_df.select("symbol", "hit_rate_bid"), [("A", 1.0), ("B", 0.0)]
    )


def log_losses(orders: pd.DataFrame, param_grid: np.ndarray) -> np.ndarray:
    log_probs = (
        np.log(param_grid[:, :1])
        - param_grid[:, 1:] @ orders[["distance", "volatility"]].to_numpy().T
    )
    return -np.where(
        orders.filled.to_numpy(bool), log_probs, np.log1p(-np.exp(log_probs))
    ).mean(axis=1)


def grid_search_min_log_loss(orders: pd.DataFrame) -> float:
    """Return the minimum log loss found by iteratively refining a grid around its best point."""
    centre = (LOW + HIGH) / 2
    radius = (HIGH - LOW) / 2
    offsets = np.array(list(itertools.product(np.linspace(-1, 1, 5), repeat=3)))
    for _ in range(60):
        param_grid = (centre + radius * offsets).clip(LOW, HIGH)
        centre = param_grid[log_losses(orders, param_grid).argmin()]
        radius = 0.85 * radius
    return log_losses(orders, centre[None])[0]


def test_fill_probability_fit_maximises_likelihood(spark, data_dir):
    sql = "SELECT DISTINCT * FROM order_events WHERE filled IS NOT NULL AND distance >= 0 AND volatility >= 0"
    orders = connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pandas()
    fits = fill_probability_fit(spark, data_dir).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(set(orders.symbol))
    for symbol, order_count, fill_rate, *params, log_loss in fits:
        symbol_orders = orders[orders.symbol == symbol]
        assert (LOW <= params).all() and (params <= HIGH).all()
        assert (order_count, fill_rate) == pytest.approx(
            (len(symbol_orders), symbol_orders.filled.mean())
        )
        assert log_loss == pytest.approx(
            log_losses(symbol_orders, np.array([params]))[0]
        )
        assert log_loss <= grid_search_min_log_loss(symbol_orders) + 1e-5


@pytest.mark.parametrize("seed", range(40))
def test_solver_handles_degenerate_inputs(seed):
    """Cover small samples, all or no orders filled, and distances that are constant, huge or collinear with volatility."""
    rng = np.random.default_rng(seed)
    order_count = rng.choice([1, 2, 5, 200])
    distance = rng.choice([0, 0.01, 1, 1000]) * (
        rng.random(order_count) if seed % 3 else np.ones(order_count)
    )
    volatility = (
        distance if seed % 5 == 0 else rng.choice([0, 1, 50]) * rng.random(order_count)
    )
    filled = rng.random(order_count) < rng.choice([0, 0.05, 0.5, 0.99, 1])
    orders = pd.DataFrame(
        {"distance": distance, "volatility": volatility, "filled": filled, "orders": 1}
    )
    assert (
        log_losses(orders, np.array([calibration._fit_max_likelihood(orders)]))[0]
        <= grid_search_min_log_loss(orders) + 1e-7
    )
