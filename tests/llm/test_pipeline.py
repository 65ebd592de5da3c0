import pytest

import corpus_pipeline
from quotelab.llm import quality
from quotelab.llm.pieces.encoding import decode
from quotelab.llm.pieces.vocabulary import Vocabulary
from quotelab.session import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def run_pipeline(spark, folder, rows):
    create_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_applies_all_stages(spark, tmp_path):
    english_rows = [
        (doc_id, generate_text(100, doc_id), "en") for doc_id in range(100, 300)
    ]
    german_text = generate_text(2000, 1, "de")
    # The email address is synthetic.
    rows = [
        (1, german_text, "de"),
        (2, f"{german_text} ende", "de"),
        (
            3,
            f"{generate_text(50, 3, 'de')} ann@example.com {generate_text(50, 4, 'de')}",
            "de",
        ),
        (4, generate_text(100, 5, "de").replace(" ", "$$$ "), "de"),
        *english_rows,
    ]
    encoded_df = run_pipeline(spark, tmp_path, rows).where("sample = 0")
    decoded_rows = encoded_df.select(
        "doc_id", decode("ids", Vocabulary.load())
    ).collect()
    doc_ids = [doc_id for doc_id, _ in decoded_rows]
    assert doc_ids.count(1) >= 2 and 2 not in doc_ids and 4 not in doc_ids
    copies = encoded_df.where("doc_id = 1").collect()
    assert sorted(row.copy for row in copies) == list(
        range(len({tuple(row.ids) for row in copies}))
    )
    assert 120 < sum(doc_id >= 100 for doc_id in doc_ids) < len(english_rows)
    assert (
        dict(decoded_rows)[3] == rows[2][1].replace("ann@example.com", "[EMAIL]")
        and dict(decoded_rows)[1] == german_text
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    result_df = materialize(
        stage(
            spark,
            with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
            "",
        ),
        name,
    )
    if stage is corpus_pipeline.encode_pieces:
        assert result_df.where("sample = 0 AND round_trip").count() == len(
            EDGE_CASE_ROWS
        )
    else:
        assert result_df.dtypes == create_documents_df(spark, []).dtypes
        assert result_df.count() == {"quality_rules": 8, "simhash_near_dedup": 11}.get(
            name, len(EDGE_CASE_ROWS)
        )


def test_quality_stage_writes_metrics_for_all_rows(spark, caplog):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    with caplog.at_level("INFO", corpus_pipeline.log.name):
        filtered_df = corpus_pipeline.filter_quality(spark, docs_df, "")
    (metrics_path,) = next(
        record.args
        for record in caplog.records
        if record.name == corpus_pipeline.log.name
    )
    assert_same_rows(filtered_df, quality.filter_by_policy(docs_df).collect())
    assert_same_rows(
        spark.read.parquet(metrics_path).drop("row"),
        quality.apply_policy(quality.write_quality_metrics(docs_df)).collect(),
    )


def test_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()
