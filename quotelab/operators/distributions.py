"""Compute per-group histograms and quantiles from counts and sketches partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.variants import explode_variants
from quotelab.operators.joins import lookup
from quotelab.session import materialize

# Accuracy for `percentile_approx`; the relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    count_as: str,
) -> DataFrame:
    """Return one row per group and `level`, with the group's exact row count and the approximate quantile."""
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(count_as),
        F.percentile_approx(value_col, list(levels), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = explode_variants(
        {"level": level, value_col: F.col("quantiles")[i]}
        for i, level in enumerate(levels)
    )
    return aggregated.select(*keys, count_as, quantiles).select(
        *keys, "level", count_as, value_col
    )


def density_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str, bins: int
) -> DataFrame:
    """Build an equal-width histogram from each group's minimum to its maximum, including empty bins.

    Rows are weighted by `count_col`. Only the last bin includes its upper edge. If all values in a group are
    equal, the bins span a range of width 1 centred on that value.
    """
    counts = df.groupBy(*keys, F.col(value_col).cast("double").alias("x")).agg(
        F.sum(count_col).alias("n")
    )
    counts = materialize(counts, "value-counts")
    padding = "if(min(x) = max(x), 0.5D, 0D)"
    ranges = counts.groupBy(*keys).agg(
        F.expr(f"min(x) - {padding} AS lo"), F.expr(f"max(x) + {padding} AS hi")
    )
    bin_counts = (
        lookup(counts, ranges, keys, spread_by=["x"])
        .groupBy(
            *keys,
            "lo",
            "hi",
            F.expr(
                f"int(least({bins - 1}, floor({bins} * (x - lo) / (hi - lo)))) AS bin"
            ),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys, "lo", F.expr(f"(hi - lo) / {bins} AS width"))
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"),
            F.sum("n").alias("size"),
        )
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        "lo + bin * width AS lower_edge",
        "lower_edge + width AS upper_edge",
        f"coalesce(counts[bin], 0) AS {count_col}",
        f"{count_col} / (size * width) AS density",
    )
