"""Merkle manifest for a dataset: a root hash that commits to every row, and a short inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Trees are split into aligned
blocks, which store each level as a string of hexadecimal digests. A parent is the hash of a fixed-width substring, and
a node's siblings are the substrings on either side of it. The block roots are the leaves of the next tier of blocks.
No row holds more than one block, regardless of source size, and document text is never shuffled.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelab.llm.tables import get_shuffle_partitions
from quotelab.session import materialize, scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
DIGEST_CHARS = 64
SIBLING_GROUP_CHARS = FAN_OUT * DIGEST_CHARS
BLOCK_LEVELS = 2
BLOCK_NODES = FAN_OUT**BLOCK_LEVELS

PROOF_SCHEMA = "array<struct<before string, after string>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<UTF-8 byte count>:<value>`, or `-` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the Merkle root from a leaf and the sibling digests in its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered from the leaf up and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _with_positions(nodes: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add each node's `position` in its `tree` and the tree's `width`. Large trees span multiple range partitions."""
    num_partitions = get_shuffle_partitions(nodes)
    # Salt with the input partition id so that many duplicate rows can spread across range partitions.
    salted = materialize(nodes.withColumn("origin", F.spark_partition_id()), "digests")
    partitioned = salted.repartitionByRange(
        num_partitions, "tree", *sort_cols, "origin"
    ).withColumn("part", F.spark_partition_id())
    partitioned = materialize(partitioned, "ranged-digests")
    tree_window = Window.partitionBy("tree")
    counts = partitioned.groupBy("tree", "part").count()
    offsets = counts.select(
        "tree",
        "part",
        (F.sum("count").over(tree_window.orderBy("part")) - F.col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(tree_window).alias("width"),
    )
    position = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("tree", "part").orderBy(*sort_cols))
        - 1
    )
    return partitioned.join(offsets, ["tree", "part"]).select(
        *nodes.columns, position.alias("position"), "width"
    )


def _hash_parent_level(level_col: str) -> Column:
    starts = F.sequence(F.lit(1), F.octet_length(level_col), F.lit(SIBLING_GROUP_CHARS))
    return F.array_join(
        F.transform(
            starts,
            lambda start: F.sha2(
                F.substring(level_col, start, SIBLING_GROUP_CHARS), 256
            ),
        ),
        "",
    )


def _build_next_tier(nodes: DataFrame) -> DataFrame:
    """Build the next tier's nodes, each with the `levels` below it. Hashing stops once a tree is a single node."""
    base_level = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "node")))["node"], ""
    )
    blocks = nodes.groupBy(
        "tree", "width", F.expr(f"position DIV {BLOCK_NODES} AS block")
    ).agg(base_level.alias("level0"))
    level_cols = [f"level{height}" for height in range(BLOCK_LEVELS + 1)]
    hash_conditions = [
        F.col("width") > FAN_OUT**height for height in range(BLOCK_LEVELS)
    ]
    for should_hash, child_col, parent_col in zip(
        hash_conditions, level_cols, level_cols[1:]
    ):
        blocks = blocks.withColumn(
            parent_col,
            F.when(should_hash, _hash_parent_level(child_col)).otherwise(
                F.col(child_col)
            ),
        )
    return blocks.select(
        "tree",
        F.col("block").alias("position"),
        F.expr(f"(width + {BLOCK_NODES - 1}) DIV {BLOCK_NODES} AS width"),
        F.col(level_cols[-1]).alias("node"),
        F.array_compact(
            F.array(*map(F.when, hash_conditions, map(F.col, level_cols)))
        ).alias("levels"),
    )


def _with_proof(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each block's `proof` and `roots` to its nodes, prepending their siblings within the block to the proof."""

    def extract_siblings(height: int) -> Column:
        node_offset = F.expr(
            f"int(position % {BLOCK_NODES} DIV {FAN_OUT**height}) * {DIGEST_CHARS}"
        )
        offset_in_group = node_offset % SIBLING_GROUP_CHARS
        level_col = f"level{height}"
        before = F.substring(
            level_col, node_offset - offset_in_group + 1, offset_in_group
        )
        after = F.substring(
            level_col,
            node_offset + DIGEST_CHARS + 1,
            SIBLING_GROUP_CHARS - DIGEST_CHARS - offset_in_group,
        )
        return F.struct(
            before.cast("string").alias("before"), after.cast("string").alias("after")
        )

    # Cast to binary to slice by byte offset; a string would be scanned from the start for every node.
    parent_blocks = blocks.select(
        "tree",
        F.col("position").alias("block"),
        F.size("levels").alias("height"),
        *[
            F.get("levels", height).cast("binary").alias(f"level{height}")
            for height in range(BLOCK_LEVELS)
        ],
        "proof",
        "roots",
    )
    steps = F.slice(
        F.array(*map(extract_siblings, range(BLOCK_LEVELS))), 1, F.col("height")
    )
    joined = nodes.withColumn("block", F.expr(f"position DIV {BLOCK_NODES}")).join(
        parent_blocks, ["tree", "block"]
    )
    return joined.select(
        *nodes.columns, F.concat(steps, "proof").alias("proof"), "roots"
    )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored as Parquet: `tier0` holds the leaves, and each higher tier holds the previous tier's blocks."""

    spark: SparkSession
    path: str

    def tier(self, index: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tier{index}")

    @functools.cached_property
    def height(self) -> int:
        max_width = self.tier(0).agg(F.max("width")).first()[0] or 0
        num_tiers = 1
        while BLOCK_NODES**num_tiers < max_width:
            num_tiers += 1
        return num_tiers

    def grow(self, leaves: DataFrame, sort_cols: Sequence[str]) -> None:
        _with_positions(leaves, sort_cols).write.parquet(f"{self.path}/tier0")
        for index in range(self.height):
            _build_next_tier(self.tier(index)).write.parquet(
                f"{self.path}/tier{index + 1}"
            )

    def tops(self) -> DataFrame:
        return self.tier(self.height)

    def prove(self, leaves: DataFrame, roots_with_proofs: DataFrame) -> DataFrame:
        lower_tiers = [*map(self.tier, range(self.height - 1, 0, -1)), leaves]
        return functools.reduce(
            lambda blocks, nodes: _with_proof(nodes, blocks),
            lower_tiers,
            roots_with_proofs,
        )


class Manifest:
    """A Merkle manifest stored at a path by `write_manifest`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._rows = _Forest(spark, f"{path}/rows")
        self._sources = _Forest(spark, f"{path}/sources")

    def root(self) -> str | None:
        """Return the root digest of the whole dataset, or None if the dataset is empty."""
        root_row = self._sources.tops().first()
        return root_row and root_row["node"]

    def subroots(self) -> DataFrame:
        """Return each `source` and its `subroot`. A source has changed between manifests only if its subroot differs."""
        return self._sources.tier(0).selectExpr(
            "if(member = '', NULL, substr(member, 2)) AS source", "node AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `note`, `subroot`, `root` and `proof` (its siblings at every level)."""
        return self._prove(self._rows.tier(0))

    def audit(self, replica: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
        """Verify every row of a dataset replica against the root, returning `doc_id` and `status`.

        A row is `verified` if its proof reproduces the root, `changed` if the manifest has only different rows with
        its id, and `unknown` otherwise. Manifest ids absent from the replica are `missing`. Duplicate rows count once.
        """
        digests = replica.select(
            F.col("doc_id").cast("bigint"), leaf_digest(fields).alias("node")
        ).distinct()
        digests = materialize(digests, "claims")
        leaves = self._rows.tier(0)
        matched = self._prove(
            leaves.dropDuplicates(["node"]).join(digests, "node", "left_semi")
        )
        verified = matched.where(fold("leaf") == F.col("root")).selectExpr(
            "leaf AS node", "'verified' AS status"
        )
        known_ids = leaves.selectExpr(
            "doc_id AS known_id", "'changed' AS fallback"
        ).distinct()
        with_status = digests.join(verified, "node", "left").join(
            known_ids, F.expr("doc_id <=> known_id"), "left"
        )
        missing = (
            leaves.select("doc_id")
            .subtract(digests.select("doc_id"))
            .withColumn("status", F.lit("missing"))
        )
        return with_status.selectExpr(
            "doc_id", "coalesce(status, fallback, 'unknown') AS status"
        ).union(missing)

    def _prove(self, leaves: DataFrame) -> DataFrame:
        root_node = self._sources.tops().withColumns(
            {"proof": F.array().cast(PROOF_SCHEMA), "roots": F.array("node")}
        )
        source_proofs = self._sources.prove(self._sources.tier(0), root_node)
        subroot_proofs = source_proofs.select(
            F.col("member").alias("tree"),
            "proof",
            F.expr("array(node, roots[0]) AS roots"),
        )
        return self._rows.prove(
            leaves, self._rows.tops().join(subroot_proofs, "tree")
        ).selectExpr(
            "doc_id",
            "node AS leaf",
            "note",
            "roots[0] AS subroot",
            "roots[1] AS root",
            "proof",
        )

    def _write(self, leaves: DataFrame) -> "Manifest":
        self._rows.grow(leaves, ["doc_id", "node"])
        self._sources.grow(
            self._rows.tops().selectExpr("'' AS tree", "tree AS member", "node"),
            ["member"],
        )
        return self


def write_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = FIELDS,
    note: Column | None = None,
) -> Manifest:
    """Write the documents' manifest to a new path, by default in the shared scratch directory.

    Every row is a leaf, hashed from its `fields`; other columns are ignored. A source's leaves are sorted by `doc_id`
    (nulls first) and then by digest, so duplicate rows are adjacent. Each level is hashed in groups of 16 until one
    node remains; a single leaf is its own subroot. Subroots are sorted bytewise by source, null first. Null and empty
    values hash differently, texts are hashed in full regardless of length, and an empty table has no root.

    `note` is a small value stored alongside each leaf. It is not hashed.
    """
    leaves = docs.select(
        F.expr("coalesce('=' || source, '') AS tree"),
        F.col("doc_id").cast("bigint"),
        leaf_digest(fields).alias("node"),
        (F.lit(None).cast("string") if note is None else note).alias("note"),
    )
    return Manifest(
        docs.sparkSession, path or scratch_path(docs.sparkSession, "manifest")
    )._write(leaves)


def verify_texts(docs: DataFrame, received_col: str) -> DataFrame:
    """Write a manifest of the documents, then verify the text in `received_col` against each row's proof.

    Returns `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root` and `verified` (whether the roots match).
    """
    received_digest = leaf_digest(
        [received_col if name == "text" else name for name in FIELDS]
    )
    proofs = write_manifest(docs, note=received_digest).proofs()
    digest_cols = proof_digest().alias("proof_sha256"), fold("note").alias(
        "folded_root"
    )
    recomputed = proofs.select("doc_id", "leaf", "subroot", "root", *digest_cols)
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))
