"""Element-wise operations that support both Spark columns and NumPy arrays.

These let each trading rule have a single implementation. Rules run as column expressions over logged states, and
on arrays inside the backtest, where each step depends on earlier fills.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = Column | np.ndarray | float


def where(condition: Values, then: Values, otherwise: Values) -> Values:
    if isinstance(condition, Column):
        return F.when(condition, then).otherwise(otherwise)
    return np.where(condition, then, otherwise)


def clip_upper(values: Values, limit: float) -> Values:
    return (
        F.least(values, F.lit(limit))
        if isinstance(values, Column)
        else np.minimum(values, limit)
    )


def clip_lower(values: Values, limit: float) -> Values:
    return (
        F.greatest(values, F.lit(limit))
        if isinstance(values, Column)
        else np.maximum(values, limit)
    )


def absolute(values: Values) -> Values:
    return F.abs(values) if isinstance(values, Column) else np.abs(values)


def floor(values: Values) -> Values:
    return F.floor(values) if isinstance(values, Column) else np.floor(values)


def exp(values: Values) -> Values:
    return F.exp(values) if isinstance(values, Column) else np.exp(values)
