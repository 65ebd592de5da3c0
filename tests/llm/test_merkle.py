import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from quotelab.llm import merkle
from quotelab.llm.tables import DOCUMENTS_SCHEMA
from quotelab.session import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    with_conflicting_columns,
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(nodes):
    """Return the Merkle root and each input node's proof: its (left, right) sibling hashes at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = list(itertools.batched(nodes, 16))
        for proof, position in zip(proofs, positions):
            group, offset = sibling_groups[position // 16], position % 16
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in sibling_groups], [
            position // 16 for position in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows, get_received_text):
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    rows_per_source = [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]
    subtrees = [
        build_reference_tree(list(map(leaf_of, source_rows)))
        for source_rows in rows_per_source
    ]
    root, subroot_proofs = build_reference_tree([subroot for subroot, _ in subtrees])
    for source_rows, (subroot, proofs), subroot_proof in zip(
        rows_per_source, subtrees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            node = leaf_of(row | {"text": get_received_text(row)})
            for left, right in proof + subroot_proof:
                node = digest(left, node, right)
            siblings_hash = digest(*itertools.chain(*proof, *subroot_proof))
            yield row["doc_id"], leaf_of(
                row
            ), subroot, root, siblings_hash, node, node == root


def make_source_rows(*sizes):
    """Generate synthetic rows with source names that exercise bytewise ordering and IDs that repeat across sources."""
    sources = itertools.chain(
        [None, "", "😀", "￿", "Z"], (f"s{i}" for i in itertools.count())
    )
    return [
        dict(doc_id=7 * i - 20, text=f"text {i}", lang="en", source=source, n_chars=i)
        for source, size in zip(sources, sizes)
        for i in range(size)
    ]


EDGE_CASE_DOCS = [
    dict(doc_id=doc_id, text=text, source="odd")
    for doc_id, text in EDGE_CASE_ROWS + [EDGE_CASE_ROWS[3]] * 40
]
MULTI_SOURCE_DOCS = (
    make_source_rows(1, 2, 16, 17, 255, 256, 257, 4097, *[1] * 12) + EDGE_CASE_DOCS
)


@pytest.mark.parametrize(
    "rows", [MULTI_SOURCE_DOCS, MULTI_SOURCE_DOCS[:1]], ids=["many", "one"]
)
def test_proofs_match_reference_tree(spark, rows):
    docs = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )
    proofs = merkle.verify_texts(
        docs.withColumn("seen", F.replace("text", F.lit("3"), F.lit("e"))), "seen"
    )
    assert_same_rows(
        proofs,
        reference_proofs(
            rows, lambda row: row["text"] and row["text"].replace("3", "e")
        ),
    )
    assert_no_python_udfs(proofs)


def test_stored_manifest_audit_detects_changed_missing_and_unknown_rows(
    spark, tmp_path
):
    rows = make_source_rows(20)
    merkle.write_manifest(create_small_df(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path))
    manifest, (root, _) = merkle.Manifest(spark, str(tmp_path)), build_reference_tree(
        list(map(leaf_of, rows))
    )
    assert manifest.root() == root and manifest.subroots().collect() == [(None, root)]
    modified_rows = [
        rows[0] | {"lang": None},
        *rows[2:],
        rows[2],
        rows[2] | {"doc_id": 999},
    ]
    expected = [(-20, "changed"), (-13, "missing"), (999, "unknown")]
    expected += [(row["doc_id"], "verified") for row in rows[2:]]
    assert_same_rows(
        manifest.audit(create_small_df(spark, modified_rows, DOCUMENTS_SCHEMA)),
        expected,
    )


def test_empty_table_has_no_root(spark):
    manifest = merkle.write_manifest(create_small_df(spark, [], DOCUMENTS_SCHEMA))
    assert manifest.root() is None and manifest.proofs().count() == 0
