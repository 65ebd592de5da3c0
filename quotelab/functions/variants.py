"""Explode each row into a fixed number of variants, such as one per model or grid point, without a join."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column with one row per variant. Each variant maps column names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def parameter_grid(**axes: Sequence[Any]) -> list[dict[str, Any]]:
    """Return the Cartesian product of the axes, with the last axis varying fastest."""
    return [dict(zip(axes, point)) for point in itertools.product(*axes.values())]
