"""Detect and repair bad trade prices using a centred rolling median (Hampel filter).

Unlike a running total, a median cannot be carried across slices. Long sessions are therefore split into overlapping
blocks, padded with the trades on either side, and each task sorts the windows of many thousands of trades at once.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quotelab.functions.values import is_positive
from quotelab.operators.feeds import SESSION, with_session_date
from quotelab.operators.series import IS_OWN_ROW, Series

TRADES = Series(SESSION, ["ts_us", "trade_id"])
VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class OutlierRule:
    """Outlier thresholds. A price is an outlier if its deviation from the window median exceeds both.

    Attributes:
        neighbours: number of trades on each side of the current trade in its window.
        mads: threshold in median absolute deviations (MADs); 7.413 MADs correspond to five standard deviations.
        share: threshold as a fraction of the median. Avoids false positives in a quiet market, where the MAD is 0.
    """

    neighbours: int = 25
    mads: float = 7.413
    share: float = 0.01

    def __post_init__(self):
        if min(self.neighbours, self.mads, self.share) < 0:
            raise ValueError("no setting of an outlier rule may be below 0")


def _medians(windows: np.ndarray) -> np.ndarray:
    """Return the median of each row, ignoring NaN."""
    sorted_windows = np.sort(windows)
    counts = np.count_nonzero(~np.isnan(windows), axis=1)
    rows = np.arange(len(windows))
    return (
        sorted_windows[rows, (counts - 1) // 2] + sorted_windows[rows, counts // 2]
    ) / 2


def _compute_median_and_mad(
    batch: pa.RecordBatch, start: int, stop: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield `batch[start:stop]` with `median` and `mad` added. NaN padding stops windows crossing block boundaries."""
    offsets = np.arange(len(batch)) + reach * np.cumsum(
        batch["_opens"].to_numpy(zero_copy_only=False)
    )
    padded = np.full(offsets[-1] + 2 * reach + 1, np.nan)
    padded[offsets + reach] = batch["_value"].to_numpy(zero_copy_only=False)
    chunk_size = max(VALUES_PER_BATCH // (2 * reach + 1), 1)
    for chunk in (
        slice(i, min(i + chunk_size, stop)) for i in range(start, stop, chunk_size)
    ):
        windows = sliding_window_view(padded, 2 * reach + 1)[offsets[chunk]]
        median = _medians(windows)
        stats = (
            pa.array(values, from_pandas=True)
            for values in (median, _medians(abs(windows - median[:, None])))
        )
        yield pa.record_batch(
            [*batch[chunk].columns, *stats], [*batch.schema.names, "median", "mad"]
        )


def _apply_sliding_window(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Compute rolling statistics over a sorted partition, buffering only the rows needed by incomplete windows."""
    buffered, start = [], 0
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        stop = max(len(rows) - reach - 1, start)
        yield from _compute_median_and_mad(rows, start, stop, reach)
        buffered = [rows[max(stop - reach, 0) :]]
        start = min(stop, reach)
    for rows in buffered:
        yield from _compute_median_and_mad(rows, start, len(rows), reach)


def with_centred_medians(
    df: DataFrame, series: Series, value_expr: str, reach: int
) -> DataFrame:
    """Add the exact rolling `median` and `mad` of `value_expr` over each row and `reach` rows on either side.

    Nulls count towards the window size but are excluded from both statistics, which are null for an all-null window.
    """
    blocks, block_keys = series.in_blocks(df, reach, reach)
    is_block_start = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(*series.order)) == 1
    )
    flagged_df = blocks.withColumns(
        {"_opens": is_block_start, "_value": F.expr(value_expr).cast("double")}
    )
    sorted_df = flagged_df.sortWithinPartitions(*block_keys, *series.order).select(
        *df.columns, IS_OWN_ROW, "_opens", "_value"
    )
    schema = sorted_df.withColumns(
        dict.fromkeys(("median", "mad"), F.lit(None).cast(DoubleType()))
    ).schema
    stats_df = sorted_df.mapInArrow(
        functools.partial(_apply_sliding_window, reach=reach), schema
    )
    return stats_df.where(IS_OWN_ROW).select(*df.columns, "median", "mad")


def repair_prices(trades: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Deduplicate trades and add `session_date`, `median_price`, `mad`, `status` and `clean_price`.

    The status is `bad_price` if the price is missing or not positive, otherwise `outlier` or `ok`. Bad prices and
    outliers are replaced by the median of the valid, unrepaired prices around them in the session, or null if none exist.
    """
    dated_df = with_session_date(trades)
    deduped_df = dated_df.withColumn("price", F.expr("nanvl(price, NULL)")).distinct()
    stats_df = with_centred_medians(
        deduped_df,
        TRADES.fitted(dated_df),
        "if(price > 0, price, NULL)",
        rule.neighbours,
    )
    deviation = F.expr("abs(price - median)")
    is_outlier = (deviation > rule.mads * F.col("mad")) & (
        deviation > rule.share * F.col("median")
    )
    status = (
        F.when(~is_positive("price"), "bad_price")
        .when(is_outlier, "outlier")
        .otherwise("ok")
    )
    repaired_df = stats_df.withColumn("status", status).withColumn(
        "clean_price", F.expr("if(status = 'ok', price, median)")
    )
    return repaired_df.withColumnRenamed("median", "median_price")


def repair_report(repaired_df: DataFrame) -> DataFrame:
    """Count trades, outliers, bad prices, and repaired and unrepairable trades per session."""
    return repaired_df.groupBy(*SESSION).agg(
        F.expr("count(*) AS trades"),
        F.expr("count_if(status = 'outlier') AS outliers"),
        F.expr("count_if(status = 'bad_price') AS bad_prices"),
        F.expr("count_if(status != 'ok' AND clean_price IS NOT NULL) AS repaired"),
        F.expr("count_if(clean_price IS NULL) AS unrepairable"),
    )
