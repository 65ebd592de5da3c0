"""Ordered window calculations over series that may be too large for one task.

A window partitioned by symbol or run would send a skewed key through a single task. A `Series` instead
range-partitions each key into slices by its order columns. Windows are evaluated within each slice, and state from
the rest of the series comes from one pre-aggregated summary row per slice.

Slice boundaries are quantiles of the data, so dense ranges get more slices and small keys are not split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from quotelab.session import SHUFFLE_PARTITIONS_CONF

SLICE = "_slice"
BLOCK = "_block"
IS_OWN_ROW = "_own_row"
POSITION = "position"
BLOCK_ROWS = 4096

# Config key for the minimum target slice size: the number of rows one task can comfortably sort.
# The target grows with the number of rows per shuffle partition.
SLICE_ROWS_CONF = "spark.quotelab.sliceRows"
DEFAULT_SLICE_ROWS = 2**19
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. `summary` aggregates one slice, and `fold` accumulates over both rows and summaries."""

    value: Column | str
    summary: str
    fold: str
    own_row: bool = True
    from_end: bool = False


def running_sum(value: Column | str, own_row: bool = True) -> RunningAggregate:
    return RunningAggregate(value, "sum({value})", "sum({value})", own_row)


def running_max(value: Column | str, own_row: bool = True) -> RunningAggregate:
    return RunningAggregate(value, "max({value})", "max({value})", own_row)


def latest(value: Column | str, own_row: bool = True) -> RunningAggregate:
    """Build a forward-fill aggregate: the last non-null value up to each row."""
    summary = "max_by({value}, if({value} IS NULL, NULL, {order}))"
    return RunningAggregate(value, summary, "last({value}, true)", own_row)


def upcoming(value: Column | str, own_row: bool = True) -> RunningAggregate:
    """Build a backward-fill aggregate: the first non-null value from each row onward."""
    summary = "min_by({value}, if({value} IS NULL, NULL, {order}))"
    return RunningAggregate(
        value, summary, "last({value}, true)", own_row, from_end=True
    )


class SliceBoundaries(NamedTuple):
    """The key and order values at which slices start, as one sorted array."""

    count: int = 0
    places: Column | None = None


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`, which must be non-null and unique within each group.

    Slice boundaries are computed from the input unless `fitted` has already set them. If the first order column
    bounds the row count, as a step number does, set `slice_width` in its units (microseconds for timestamps) to
    skip that pass.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_width: int | None = None
    cuts: SliceBoundaries | None = None

    def fitted(self, df: DataFrame) -> "Series":
        """Return a copy with slice boundaries at each key's quantiles, estimated from a deduplicated sample.

        Only key and order columns are read, so a source table can replace a DataFrame that is expensive to derive
        from it. There are at most about `SLICES_PER_PARTITION` boundaries per shuffle partition, regardless of the
        number of rows and keys.
        """
        conf, row_count = df.sparkSession.conf, df.count()
        balanced_slice_rows = row_count // (
            SLICES_PER_PARTITION * int(conf.get(SHUFFLE_PARTITIONS_CONF))
        )
        target_rows = max(
            int(conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS))), balanced_slice_rows
        )
        if row_count <= target_rows:
            return replace(self, cuts=SliceBoundaries())
        sample_step = max(target_rows // SAMPLES_PER_SLICE, 1)
        sample = (
            df.select(self._place(df).alias("place"))
            .where(f"xxhash64(place) % {sample_step} = 0")
            .distinct()
        )
        rank = (
            F.row_number().over(
                Window.partitionBy(*[f"place.{key}" for key in self.keys]).orderBy(
                    "place"
                )
            )
            - 1
        )
        slice_starts = sample.withColumn("rank", rank).where(
            f"rank > 0 AND rank % {target_rows // sample_step} = 0"
        )
        count, boundaries_json = slice_starts.selectExpr(
            "count(*)", "to_json(sort_array(collect_list(place)))"
        ).first()
        boundaries = F.from_json(
            F.lit(boundaries_json),
            f"array<{sample.schema['place'].dataType.simpleString()}>",
        )
        return replace(self, cuts=SliceBoundaries(count, boundaries))

    @property
    def is_whole(self) -> bool:
        """Whether every key is known to fit in one slice, so no state has to be carried between slices."""
        return self.cuts is not None and not self.cuts.count

    def _for(self, df: DataFrame) -> "Series":
        return (
            self.fitted(df) if self.cuts is None and self.slice_width is None else self
        )

    def _place(self, df: DataFrame) -> Column:
        return F.expr(
            f"struct({', '.join(f'{_order_value_expr(df, name)} AS {name}' for name in (*self.keys, *self.order))})"
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, found by binary search over the boundaries or derived from `slice_width`."""
        boundaries = self._for(df).cuts
        if boundaries is None:
            return df.selectExpr(
                "*",
                f"{_order_value_expr(df, self.order[0])} div {self.slice_width} AS {SLICE}",
            )
        df, sort_key, slice_id = (
            df.withColumn(SLICE, F.lit(0)),
            self._place(df),
            F.col(SLICE),
        )
        for stride in (
            1 << bit for bit in reversed(range(boundaries.count.bit_length()))
        ):
            reaches_boundary = (
                F.get(boundaries.places, slice_id + (stride - 1)) <= sort_key
            )
            df = df.withColumn(
                SLICE, slice_id + F.when(reaches_boundary, stride).otherwise(0)
            )
        return df

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition by slice and key, so that per-slice grouping and `scan` do not shuffle the rows again."""
        return (
            df.repartition(*self.keys)
            if self.is_whole
            else self.beside(self.sliced(df))
        )

    def beside(self, sliced_df: DataFrame) -> DataFrame:
        """Co-partition rows that have a slice ID with the output of `partitioned`, so their union needs no shuffle."""
        return sliced_df.repartition(SLICE, *self.keys)

    def scan(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add running aggregates over the whole series, one column per keyword argument.

        Each slice gets one seed row that sorts first and holds the aggregates of all preceding slices.
        """
        values = {
            name: F.expr(agg.value) if isinstance(agg.value, str) else agg.value
            for name, agg in aggs.items()
        }
        other_cols = [name for name in df.columns if name not in (*aggs, SLICE)]
        is_sliced = SLICE in df.columns
        series = self if is_sliced else self._for(df)
        if series.is_whole:
            per_key_exprs = [
                _running_window_expr(name, agg, self.keys, [], self.order, agg.own_row)
                for name, agg in aggs.items()
            ]
            return df.withColumns(values).selectExpr(*other_cols, *per_key_exprs)

        df = (df if is_sliced else series.sliced(df)).withColumns(values)
        order = f"struct({', '.join(self.order)})"
        summaries = df.groupBy(SLICE, *self.keys).agg(
            *[
                F.expr(f"{agg.summary.format(value=name, order=order)} AS {name}")
                for name, agg in aggs.items()
            ]
        )
        seed_exprs = [
            _running_window_expr(name, agg, self.keys, [], [SLICE], own_row=False)
            for name, agg in aggs.items()
        ]
        seeds = summaries.selectExpr(*self.keys, SLICE, *seed_exprs, "true AS _seed")
        # Put the slice ID first: Spark sorts fastest when the leading key has high cardinality.
        per_slice_exprs = [
            _running_window_expr(
                name, agg, [SLICE, *self.keys], ["_seed DESC"], self.order, agg.own_row
            )
            for name, agg in aggs.items()
        ]
        # Re-alias the columns so that Spark optimises both uses of the input identically and reuses their shuffles.
        seeded = df.toDF(*df.columns).unionByName(
            self.beside(seeds) if is_sliced else seeds, allowMissingColumns=True
        )
        return (
            seeded.selectExpr(*other_cols, *per_slice_exprs, "_seed")
            .where("_seed IS NULL")
            .drop("_seed")
        )

    def number(
        self, df: DataFrame, name: str = POSITION, **aggs: RunningAggregate
    ) -> DataFrame:
        """Add a zero-based row number per series, computing any other running aggregates in the same pass."""
        return self.scan(df, **{name: running_sum("1L")}, **aggs).withColumn(
            name, F.col(name) - 1
        )

    def in_blocks(
        self, df: DataFrame, before: int, after: int = 0, **aggs: RunningAggregate
    ) -> tuple[DataFrame, list[str]]:
        """Number the rows (`position`) and assign them to overlapping blocks. Return the rows and block key columns.

        Each block is padded with copies of `before` preceding and `after` following rows, where `IS_OWN_ROW` is false.
        """
        series = self._for(df)
        numbered = series.number(df, **aggs)
        if series.is_whole:
            return numbered.withColumn(IS_OWN_ROW, F.lit(True)), list(self.keys)
        block_size = max(BLOCK_ROWS, 8 * (before + after))
        block_ids = f"sequence(greatest({POSITION} - {after}, 0) div {block_size}, ({POSITION} + {before}) div {block_size})"
        blocks = numbered.selectExpr("*", f"explode_outer({block_ids}) AS {BLOCK}")
        return blocks.withColumn(
            IS_OWN_ROW, F.expr(f"{BLOCK} = {POSITION} div {block_size}")
        ), [*self.keys, BLOCK]

    def rolling(
        self,
        df: DataFrame,
        lookback: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        **aggs: RunningAggregate,
    ) -> DataFrame:
        """Apply window expressions that look back at most `lookback` rows.

        `transform` receives the rows from `in_blocks` and the window spec to use, and must only add columns.
        """
        blocks, block_keys = self.in_blocks(df, lookback, **aggs)
        return (
            transform(blocks, Window.partitionBy(*block_keys).orderBy(*self.order))
            .where(IS_OWN_ROW)
            .drop(BLOCK, IS_OWN_ROW)
        )


def _order_value_expr(df: DataFrame, name: str) -> str:
    return (
        f"unix_micros({name})" if df.schema[name].dataType == TimestampType() else name
    )


def _running_window_expr(
    name: str,
    agg: RunningAggregate,
    keys: Sequence[str],
    sort_prefix: list[str],
    order: Sequence[str],
    own_row: bool,
) -> str:
    """Build the SQL window expression for a running aggregate. `from_end` reverses `order` but not `sort_prefix`."""
    sort_keys = [
        *sort_prefix,
        *(f"{column} DESC" if agg.from_end else column for column in order),
    ]
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if own_row else '1 PRECEDING'}"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(sort_keys)} {frame}"
    return f"{agg.fold.format(value=name)} OVER ({window}) AS {name}"
