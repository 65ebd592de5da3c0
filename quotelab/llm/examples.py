"""Bounded samples of labelled texts, for fitting classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.llm.columns import array_literal, uniform
from quotelab.session import materialize


def _sample_fraction(sample_size: int, total_rows: int) -> float:
    """Return a sampling fraction that yields at least `sample_size` rows with very high probability."""
    return (2 * sample_size + 50) / max(total_rows, 1)


def sample_bottom_k(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest `draw`, a value in [0, 1), in ascending order.

    Rows are pre-filtered, since every partition would otherwise send its own `limit` rows to the driver.
    """
    return (
        df.where(F.col("draw") < _sample_fraction(limit, df.count()))
        .orderBy("draw")
        .limit(limit)
    )


def sample_by_label(
    labelled_df: DataFrame, per_label: int, max_labels: int
) -> tuple[dict[str, int], DataFrame]:
    """Return row counts by label in alphabetical order, and a sample of up to `per_label` distinct texts per label.

    `labelled_df` has `label` and `text`; rows with a null in either are dropped. The sample has `label` (its index in
    the counts), `text` and `place` (1-based rank within the label). Texts are selected by hash, so the sample doesn't
    depend on the partitioning, and large labels are downsampled before any text is shuffled.
    """
    valid_df = labelled_df.select(F.col("label").cast("string"), "text").dropna()
    stats_df = valid_df.groupBy("label").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    label_stats = sorted(stats_df.limit(max_labels + 1).collect())
    if len(label_stats) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    counts = {label: count for label, count, _ in label_stats}
    fractions = array_literal(
        [
            _sample_fraction(per_label, num_distinct)
            for _, _, num_distinct in label_stats
        ],
        "array<double>",
    )
    label_index = (
        F.array_position(
            array_literal(list(counts), "array<string>"), F.col("label")
        ).cast("int")
        - 1
    )
    sampled_df = (
        valid_df.select(label_index.alias("label"), "text")
        .where(uniform("text") < F.get(fractions, "label"))
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform("text"), "text")
    )
    return counts, materialize(
        sampled_df.withColumn("place", rank).where(F.col("place") <= per_label),
        "examples",
    )
