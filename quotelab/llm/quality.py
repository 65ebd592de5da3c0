"""Document quality rules, with results stored as a failure bitmask in a metrics table.

Texts are scanned once to compute metrics and set one bit per failed rule. A policy is a versioned mask over those bits,
so changing the policy or measuring a rule's impact requires only the metrics table, not the text.
"""

import functools
import operator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.columns import evaluate_once, map_windows, or_empty, words
from quotelab.session import scratch_path
from quotelab.sources.files import write_table

REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's position is its bit in stored metrics tables, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass to be kept."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return functools.reduce(
            operator.or_, (RULE_BITS[rule] for rule in self.rules), 0
        )

    def failures(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)


BASE = Policy("v1", ("too_few_words", "repeated_windows"))
STANDARD = Policy(
    "v2",
    (
        *BASE.rules,
        "many_symbols",
        "mostly_capitals",
        "few_letters",
        "odd_word_length",
        "stuttering",
    ),
)
STRICT = Policy("v3", (*STANDARD.rules, "repeated_lines", "too_many_words"))


class QualityFilterResult(NamedTuple):
    """Metrics and pass/fail results for every row (`ledger`), and the passing rows with all their columns (`kept`)."""

    ledger: DataFrame
    kept: DataFrame


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at `starts`, which must be in ascending order."""
    width = F.lit(REPEAT_WINDOW)
    new_word_counts = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)


def _duplicate_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of the duplicates in a sorted array of windows."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["words"] == F.get(ordered, i - 1)["words"]) | (
            window["words"] == F.get(ordered, i + 1)["words"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in duplicate windows. Windows are compared as text unless all their hashes are distinct."""
    hashes = map_windows(tokens, REPEAT_WINDOW, lambda window, _: F.xxhash64(window))
    windows = map_windows(
        tokens,
        REPEAT_WINDOW,
        lambda window, start: F.struct(
            F.concat_ws(" ", window).alias("words"), start.alias("start")
        ),
    )
    all_distinct = F.size(F.array_distinct(hashes)) > F.size(tokens) - REPEAT_WINDOW
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(F.sort_array(windows), _duplicate_window_starts),
            _count_covered_words,
        )
    )


def _compute_text_metrics(text: Column, tokens: Column, lines: Column) -> Column:
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stutters": F.size(
            F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
        ),
    }
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = or_empty("text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    metrics = evaluate_once(
        words(text),
        lambda tokens: evaluate_once(
            non_blank_lines, lambda lines: _compute_text_metrics(text, tokens, lines)
        ),
    )
    bitmask_expr = " | ".join(
        f"IF({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    # The generator blocks predicate pushdown, so a later `where` can't make Spark recompute the metrics.
    return docs.select(passthrough_col, F.inline(F.array(metrics))).withColumn(
        "failure_bits", F.expr(bitmask_expr)
    )


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return one row per input row: `doc_id`, its quality metrics and `failure_bits`.

    `word_chars` counts the code points in words, `n_symbols` the characters in `#*$%&|<>`, `n_lines` the non-blank
    lines, `n_dup_lines` those that duplicate an earlier line, `n_repeat_words` the words in eight-word windows that
    occur more than once, and `n_stutters` the words equal to the previous word. A null text is treated as empty: all
    metrics are 0 and it fails `too_few_words`. Each row is evaluated independently and in full, regardless of its ID or
    length. The table is written as Parquet to `path`, which must not exist, or by default to the shared scratch directory.
    """
    metrics = _evaluate_rules(docs, F.col("doc_id"))
    path = path or scratch_path(docs.sparkSession, "quality-ledger")
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `base_failed`, `kept` and `policy` (version) columns to a metrics table."""
    return metrics.withColumns(
        {
            "base_failed": BASE.failures() != 0,
            "kept": policy.failures() == 0,
            "policy": F.lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with all their columns, in a single scan and without a shuffle."""
    return (
        apply_policy(_evaluate_rules(docs, F.struct("*").alias("row")), policy)
        .where("kept")
        .select("row.*")
    )


def run_quality_filter(
    docs: DataFrame, policy: Policy = STANDARD, path: str | None = None
) -> QualityFilterResult:
    """Evaluate the rules once, and write both the metrics and the rows that pass the policy, without a shuffle.

    A single Parquet table, at a new `path` or in the shared scratch directory, holds the result for every input row.
    Passing rows are stored alongside their metrics in the `row` column, which metrics queries never read. Edge cases
    are handled as in `write_quality_metrics`, input columns are preserved regardless of name, and an empty input
    returns two empty DataFrames.
    """
    evaluated = apply_policy(_evaluate_rules(docs, F.struct("*").alias("row")), policy)
    results = evaluated.select("row.doc_id", "*").withColumn(
        "row", F.when(F.col("kept"), F.col("row"))
    )
    stored = write_table(
        results, path or scratch_path(docs.sparkSession, "quality-ledger")
    )
    return QualityFilterResult(stored.drop("row"), stored.where("kept").select("row.*"))


def _count_failure_patterns(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words whose result depends on that rule alone.

    The latter are recovered if an `enforced` rule is removed from the policy, and lost if an unenforced rule is added.
    `implied_bits` marks the other rules that every failing document also fails. An empty metrics table returns no rows.
    """
    rules = [
        F.struct(F.lit(rule).alias("rule"), F.lit(bit).cast("bigint").alias("bit"))
        for rule, bit in RULE_BITS.items()
    ]
    bit = F.col("bit")
    fails_rule = F.col("failure_bits").bitwiseAND(bit) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(F.bitwise_not(bit)) == 0
    )
    by_rule = _count_failure_patterns(metrics).select("*", F.inline(F.array(*rules)))
    return by_rule.groupBy(
        "rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced")
    ).agg(
        F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
        F.sum(F.when(is_only_failure, F.col("docs")).otherwise(0)).alias(
            "decided_docs"
        ),
        F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
            "decided_words"
        ),
        F.bit_and(F.when(fails_rule, F.col("failure_bits").bitwiseXOR(bit))).alias(
            "implied_bits"
        ),
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by their pass/fail results under two policies, with each group's combined failure bits."""
    pass_flags = (old.failures() == 0).alias("kept_before"), (
        new.failures() == 0
    ).alias("kept_after")
    aggregations = (
        F.sum("docs").alias("docs"),
        F.sum("words").alias("words"),
        F.bit_or("failure_bits").alias("seen_bits"),
    )
    return _count_failure_patterns(metrics).groupBy(*pass_flags).agg(*aggregations)
