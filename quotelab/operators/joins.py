"""Lookup, as-of and interval joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quotelab.operators.series import Series, latest, upcoming
from quotelab.session import SHUFFLE_PARTITIONS_CONF, materialize

BROADCAST_BYTES = 32 * 2**20

# Spark estimates plan size from compressed file sizes, and the decoded rows can be many times larger. With this
# margin, an estimate is trusted only up to a fifth of Spark's auto-broadcast threshold.
ESTIMATE_MARGIN = 16

# Successive bin widths in an interval join grow by a factor of 2**WIDTH_BITS.
WIDTH_BITS = 3


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                F.lit(8),
            )
        case StringType() | BinaryType():
            return 8 + F.zeroifnull(F.octet_length(value))
        case ArrayType():
            return 8 + F.zeroifnull(
                F.aggregate(
                    value,
                    F.lit(0),
                    lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
                )
            )
    return F.lit(8)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a much smaller lookup table that may still grow with the data. The table is computed once.

    The table is broadcast directly if Spark's statistics show it is tiny. Otherwise it is materialized, measured and
    broadcast if it fits. If it is too large, each join key is salted by hashing the `spread_by` columns of `df`, with
    one salt bucket per average partition's worth of rows.
    """
    keys = list(keys)
    if (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * ESTIMATE_MARGIN
        <= BROADCAST_BYTES
    ):
        return df.join(F.broadcast(lookup_df), keys, how)
    size_bytes = F.sum(
        _estimate_bytes(F.struct(*lookup_df.columns), lookup_df.schema)
    ).alias("bytes")
    lookup_df = materialize(
        lookup_df.observe(observation := Observation(), size_bytes), "lookup"
    )
    if (observation.get.get("bytes") or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), keys, how)

    counts = materialize(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), "key-counts"
    )
    partition_size = (counts.agg(F.sum("_rows")).first()[0] or 1) / int(
        df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    hot_keys = F.broadcast(
        counts.select(
            *keys, F.ceil(F.col("_rows") / partition_size).alias("_salts")
        ).where("_salts > 1")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.hash(*spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    event_id: str,
    before: str | None = None,
    after: str | None = None,
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """As-of join each row to the previous and/or next event with the same key, added as struct columns.

    The column named by `before` holds the last event at or before the row's time, and the one named by `after` holds
    the first event strictly after it. Each is null if there is no match. Ties are broken by `event_id`.
    Slice boundaries come from the keys and times of both inputs, or of the cheaper upstream tables in `sized_by`.
    """
    payload = ", ".join(name for name in events.columns if name not in keys)
    left_keys, right_keys = (
        side.select(*keys, time) for side in sized_by or (df, events)
    )
    sort_keys = left_keys.selectExpr("*", "1 AS _side", "0L AS _id").union(
        right_keys.selectExpr("*", "0", "0L")
    )
    events = events.selectExpr(
        *keys,
        time,
        "0 AS _side",
        f"bigint({event_id}) AS _id",
        f"struct({payload}) AS _event",
    )
    timeline = df.selectExpr("*", "1 AS _side", "0L AS _id").unionByName(
        events, allowMissingColumns=True
    )
    scan_specs = {
        name: scan_fn("_event")
        for name, scan_fn in ((before, latest), (after, upcoming))
        if name
    }
    joined_df = (
        Series(keys, [time, "_side", "_id"])
        .fitted(sort_keys)
        .scan(timeline, **scan_specs)
    )
    return joined_df.where("_side = 1").drop("_side", "_id", "_event")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to every interval with the same key where `start < time < end`. Times must be integers.

    Binning turns the range join into an equi-join, but no single bin width suits intervals from seconds to days. Each
    interval is assigned to one or two bins of the smallest width that spans it, and each point to one bin per width in
    use. An interval covers at least an eighth of its bin width, which limits the number of non-matching candidates.
    """
    exponent = f"int(ceil(log2({end} - {start}) / {WIDTH_BITS})) * {WIDTH_BITS}"
    sized_intervals = intervals.where(f"{end} > {start}").selectExpr(
        "*", f"least({exponent}, 63) AS _width"
    )
    widths = [
        width for (width,) in sized_intervals.select("_width").distinct().collect()
    ]
    binned_df = sized_intervals.selectExpr(
        "*", f"explode(sequence({start} >> _width, {end} >> _width)) AS _bin"
    )
    exploded_df = points.withColumn(
        "_width", F.explode(F.lit(widths).cast("array<int>"))
    )
    candidates = lookup(
        exploded_df.selectExpr("*", f"{time} >> _width AS _bin"),
        binned_df,
        [*keys, "_width", "_bin"],
        points.columns,
    )
    return candidates.where(f"{start} < {time} AND {time} < {end}").drop(
        "_width", "_bin"
    )
