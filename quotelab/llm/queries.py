"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import functools
import itertools
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm import language, mixing, quality, sharding, simhash, substrings
from quotelab.llm.pieces.encoding import sample_segmentations
from quotelab.llm.pieces.vocabulary import Vocabulary
from quotelab.llm.pii.detection import find_personal_data
from quotelab.llm.pii.labels import bootstrap_labels
from quotelab.llm.pii.patterns import PII_KINDS
from quotelab.llm.pii.training import fit_tagger
from quotelab.llm.tables import read_documents, read_labels
from quotelab.llm.toxicity.scoring import score_toxicity
from quotelab.llm.toxicity.training import fit_toxicity, sample_labelled_examples

SQL_FOLDER = Path(__file__).parent
NUM_SHARDS = 16
POLICIES = (quality.BASE, quality.STANDARD, quality.STRICT)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with their inclusion scores."""
    return sample_segmentations(
        read_documents(spark, data_dir), Vocabulary.load(model_path)
    )


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count in a mixture balanced by predicted language."""
    docs = read_documents(spark, data_dir)
    return mixing.compute_mixing_rates(docs, mixing.fit_domains(docs, "lang"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, returning each document's removed word count and a hash of the remaining text."""
    deduplicated = substrings.remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and pass/fail result under the standard policy."""
    results = quality.apply_policy(
        quality.write_quality_metrics(read_documents(spark, data_dir))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *[name for name in results.columns if name not in leading_cols]
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of every rule, enforced or not, under each policy version. The texts are scanned only once."""
    metrics = quality.write_quality_metrics(read_documents(spark, data_dir))
    ablations = [
        quality.compute_rule_ablations(metrics, policy).select(
            F.lit(policy.version).alias("policy"), "*"
        )
        for policy in POLICIES
    ]
    return functools.reduce(DataFrame.union, ablations)


def quality_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words whose result changes or stays the same between consecutive policy versions."""
    metrics = quality.write_quality_metrics(read_documents(spark, data_dir))
    comparisons = [
        quality.compare_policies(metrics, old, new).select(
            F.lit(new.version).alias("policy"), "*"
        )
        for old, new in itertools.pairwise(POLICIES)
    ]
    return functools.reduce(DataFrame.union, comparisons)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the IDs are `held_out`; null IDs are neither held out nor trained on."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS string)) % 4 = 2")
    )
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 3.
    """
    return simhash.near_duplicate_groups(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 contiguous shards. Shards are balanced by bytes, so `grown_shard` is null."""
    return sharding.assign_shards(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a hash of those matches, and all PII spans as `kind:start:end`."""
    docs = read_documents(spark, data_dir)
    detections = find_personal_data(docs, fit_tagger(bootstrap_labels(docs)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    counts = {
        f"n_{kind}": F.size(pattern_spans)
        - F.size(F.array_remove(pattern_spans["kind"], kind))
        for kind in PII_KINDS
    }
    return detections.select(
        "doc_id",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the IDs are `held_out`; null IDs are neither held out nor trained on."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)")
    scored = score_toxicity(
        docs,
        fit_toxicity(
            sample_labelled_examples(
                docs, read_labels(spark, data_dir).where(~held_out)
            )
        ),
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_sentences"
    )
