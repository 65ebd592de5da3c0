"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII masking, domain mixing and tokenization.

Each stage consumes the previous stage's output. All but the last return the columns of the `documents` table.
Every stage processes full texts of any length, ignores extra columns, and returns empty output for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm import mixing, quality, simhash
from quotelab.llm.pieces.encoding import sample_segmentations
from quotelab.llm.pieces.vocabulary import Vocabulary
from quotelab.llm.pii.detection import mask_personal_data
from quotelab.llm.pii.labels import bootstrap_labels
from quotelab.llm.pii.training import fit_tagger
from quotelab.llm.tables import read_documents
from quotelab.session import materialize, scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard quality policy. Null and empty texts are dropped; duplicate rows are evaluated independently.

    The ledger is kept in the shared scratch directory for auditing rejections and evaluating other policies.
    """
    path = scratch_path(spark, "quality-ledger")
    log.info("writing the quality ledger to %s", path)
    return quality.run_quality_filter(docs.select(COLUMNS), path=path).kept


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster."""
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=3, max_distance=3
    )


def mask_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    masked_df = mask_personal_data(
        docs.select(COLUMNS), fit_tagger(bootstrap_labels(docs))
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance languages at the same token count by downsampling common ones and upsampling rare ones.

    Domains are predicted from the text, so rows without `lang` are included. If no row has one, each is kept once.
    """
    return mixing.mix(docs.select(COLUMNS), mixing.fit_domains(docs, "lang"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct segmentations per row, independently for each `copy`. Null texts get no token ids."""
    return sample_segmentations(
        mixing.number_copies(docs), Vocabulary.load(), copy="copy"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("personal_data", mask_private_values),
    ("domain_mixing", mix_domains),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
