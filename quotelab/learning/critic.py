"""A state-value model: least-squares regression on the observation features and their squares."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions.observations import NUM_FEATURES
from quotelab.operators.joins import lookup
from quotelab.session import create_small_df

MODEL_SCHEMA = "intercept double, coefficients array<double>"
POLYNOMIAL_TERMS = [
    f"pow(obs[{i}], {power})" for power in (1, 2) for i in range(NUM_FEATURES)
]


def with_held_out(steps: DataFrame) -> DataFrame:
    """Flag each run's last buffer as `held_out`, unless it is the run's only buffer."""
    last_rollouts = steps.groupBy("run_id").agg(
        F.expr("nullif(max(rollout), min(rollout)) AS last_rollout")
    )
    joined = lookup(steps, last_rollouts, ["run_id"], spread_by=["rollout"])
    return joined.withColumn("held_out", F.expr("rollout <=> last_rollout")).drop(
        "last_rollout"
    )


def fit(steps: DataFrame) -> DataFrame:
    """Fit a regression on `value_target` and return the model as a single-row DataFrame.

    A single aggregation computes the means and covariances of the terms, and the normal equations are solved on the
    driver. Constant or collinear terms get the minimum-norm solution.
    """
    columns = [*POLYNOMIAL_TERMS, "value_target"]
    terms = steps.selectExpr(f"array({', '.join(columns)}) AS terms").selectExpr(
        "terms", "posexplode(terms)"
    )
    covariances = F.array(
        *[F.expr(f"covar_pop(col, terms[{i}])") for i in range(len(columns))]
    )
    moments = (
        terms.groupBy("pos")
        .agg(F.avg("col"), F.expr("max(col) > min(col)"), covariances)
        .collect()
    )
    model = {"intercept": 0.0, "coefficients": [0.0] * len(POLYNOMIAL_TERMS)}
    if moments:
        _, means, has_variance, covariance = map(np.array, zip(*sorted(moments)))
        active = np.flatnonzero(has_variance[:-1])
        scale = np.sqrt(np.diag(covariance)[active])
        correlation = covariance[np.ix_(active, active)] / np.outer(scale, scale)
        coefficients = np.zeros(len(POLYNOMIAL_TERMS))
        coefficients[active] = (
            np.linalg.lstsq(correlation, covariance[active, -1] / scale, rcond=1e-12)[0]
            / scale
        )
        model = {
            "intercept": means[-1] - coefficients @ means[:-1],
            "coefficients": coefficients.tolist(),
        }
    return create_small_df(steps.sparkSession, [model], MODEL_SCHEMA)


def predict_value(model: DataFrame) -> Column:
    """Return an expression that applies a stored model to the `obs` column."""
    intercept, coefficients = model.first()
    return F.expr(
        " + ".join(
            [
                f"{intercept!r}D",
                *(
                    f"{c!r}D * {term}"
                    for c, term in zip(coefficients, POLYNOMIAL_TERMS)
                ),
            ]
        )
    )
