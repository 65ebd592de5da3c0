"""Deterministic random sampling based on a seed and a row key.

Unlike `rand()`, results don't depend on row order, partitioning or task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


class RandomGenerator:
    """Generates one independent sample per row and tag."""

    def __init__(self, seed: int | str, *keys: Column | str):
        self.key = [F.lit(str(seed)), *keys]

    def unit(self, tag: str) -> Column:
        """Sample uniformly from [0, 1)."""
        return F.shiftrightunsigned(F.xxhash64(*self.key, F.lit(tag)), 11) / float(
            2**53
        )

    def uniform(self, tag: str, low: float, high: float) -> Column:
        return low + (high - low) * self.unit(tag)

    def exponential(self, tag: str, mean: float) -> Column:
        return -mean * F.log(1 - self.unit(tag))

    def normal(self, tag: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        return F.sqrt(self.exponential(f"{tag}_a", 2.0)) * F.cos(
            2 * math.pi * self.unit(f"{tag}_b")
        )

    def poisson(self, tag: str, mean: Column | float) -> Column:
        """Sample a Poisson count by inverse transform. The PMF is kept in log space to avoid underflow at large means."""
        mean = F.lit(mean)

        def make_state(count: Column, log_pmf: Column, remaining: Column) -> Column:
            return F.struct(
                count.alias("count"), log_pmf.alias("log_mass"), remaining.alias("left")
            )

        def update_state(state: Column, count: Column) -> Column:
            log_pmf = state["log_mass"] + F.log(mean / count)
            next_state = make_state(count, log_pmf, state["left"] - F.exp(log_pmf))
            return F.when(state["left"] < 0, state).otherwise(next_state)

        # Bernstein's inequality gives an upper bound on the count for this uniform sample.
        neg_log_tail = self.exponential(tag, 1.0)
        counts = F.sequence(
            F.lit(1),
            (mean + F.sqrt(2 * mean * neg_log_tail) + neg_log_tail / 3 + 1).cast("int"),
        )
        initial_state = make_state(F.lit(0), -mean, self.unit(tag) - F.exp(-mean))
        return F.aggregate(counts, initial_state, update_state)["count"]


class PortableRandomGenerator(RandomGenerator):
    """Derives samples from the MD5 of `seed|key|...|tag`, so other tools can reproduce a backtest exactly."""

    def unit(self, tag: str) -> Column:
        digest = F.md5(F.concat_ws("|", *self.key, F.lit(tag)))
        return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / float(2**52)
