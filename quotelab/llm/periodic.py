"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence.

Runs never span documents, so no shuffle is needed. Each task compresses its texts into a grammar, one chunk at a time,
and finds the runs on that grammar.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import flatten_words, map_texts, lengths_to_offsets
from quotelab.llm.grammar import find_maximal_runs

MIN_WORDS = 6
MIN_EXPONENT = 4
CHUNK_BYTES = 2**19

RUN_RESULT_SCHEMA = "struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed_text string>"


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_exponent: int
) -> pa.Array:
    tokens, offsets = flatten_words(texts)
    start, end, period = find_maximal_runs(
        tokens.dictionary_encode().indices.to_numpy(), offsets, min_words, min_exponent
    )
    run_offsets = np.searchsorted(start, offsets)
    fields = {
        "start": start - offsets[:-1].repeat(np.diff(run_offsets)),
        "length": end - start,
        "period": period,
    }
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )

    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(tokens) + 1)
        for bounds in (start + period, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], tokens.filter(keep_mask)
        ),
        b" ",
    )
    return pa.StructArray.from_arrays(
        [runs, collapsed.cast(pa.string())], ["runs", "collapsed_text"]
    )


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Add `runs` and `collapsed_text` columns, replacing any existing columns with those names.

    A run is a maximal periodic sequence of words, where `period` is its smallest period and `length` is at least
    `min_words` words and `min_exponent` periods. Runs may overlap, and are sorted by `start` (a zero-based word index)
    and then by period. The collapsed text drops every word that falls after the first period of any run, and joins the
    remaining words with single spaces.

    A null or blank text has no runs and collapses to an empty string. Rows are processed independently, so duplicate
    rows get the same result and empty input gives empty output. Texts are never truncated, and memory use is
    proportional to a text's word count.
    """
    if min_exponent < 3:
        raise ValueError("a run has at least three periods")
    process_chunk = functools.partial(
        _find_and_collapse_runs, min_words=min_words, min_exponent=min_exponent
    )
    result = map_texts("text", process_chunk, RUN_RESULT_SCHEMA, CHUNK_BYTES)
    return docs.withColumns(
        {"runs": result["runs"], "collapsed_text": result["collapsed_text"]}
    )


def longest_run(runs: Column) -> Column:
    """Return the longest run (the first one on ties), or null if there are no runs."""
    return F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )


def build_run_report(docs: DataFrame) -> DataFrame:
    """Return each row's run count, longest run, and SHA-256 digests of its runs and its collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run(F.col("runs")))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            F.sha2(F.concat_ws("", run_lines), 256).alias("runs_sha256"),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )
