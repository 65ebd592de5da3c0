from collections import Counter

from quotelab.llm import quality, queries
from quotelab.session import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(19, 1),
    "repeated_windows": f"{generate_text(20, 2)} {generate_text(50, 3)} {generate_text(20, 2)}",
    "many_symbols": generate_text(50, 4).replace(" ", " | "),
    "mostly_capitals": generate_text(50, 5).upper(),
    "few_letters": " ".join(map(str, range(100, 150))),
    "odd_word_length": " ".join(
        generate_text(9, seed).replace(" ", "") for seed in range(30)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(30, 6).split()),
    "repeated_lines": "\nmenu\n".join(generate_text(10, seed) for seed in range(8)),
}


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    text_at_threshold = (
        f"{generate_text(15, 7)} {generate_text(70, 8)} {generate_text(15, 7)}"
    )
    boundary_texts = [
        text_at_threshold,
        text_at_threshold.replace(generate_text(70, 8), generate_text(69, 8)),
        generate_text(20, 9),
        "a " * 8,
        "a " * 9,
        "a\r\na\na\n \n ",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts])]
    verdicts_df = quality.apply_policy(
        quality.write_quality_metrics(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert_same_rows(
        verdicts_df.select(columns),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert [reference_metrics(text)[-1] for text in boundary_texts[:3]] == [
        False,
        True,
        False,
    ]


def test_each_rule_sets_its_failure_bit_in_written_metrics(spark, tmp_path):
    quality.write_quality_metrics(
        create_documents_df(spark, list(enumerate(LOW_QUALITY_TEXTS.values()))),
        str(tmp_path / "ledger"),
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger")).select(
        "doc_id", "failure_bits"
    )
    assert_same_rows(
        metrics_df, enumerate(quality.RULE_BITS[rule] for rule in LOW_QUALITY_TEXTS)
    )


def test_filter_preserves_passing_rows_and_computes_metrics_once(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, generate_text(50, 1)),
                (1, generate_text(50, 1)),
                (2, None),
                (3, LOW_QUALITY_TEXTS["many_symbols"]),
            ],
        )
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.where("doc_id = 1"))
    assert_no_python_udfs(filtered_df)
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("[#*$%&|<>]")
        == 1
    )


def test_ablations_and_policy_changes_are_derived_from_failure_bits(spark):
    rows = [
        {"failure_bits": bits, "n_words": 10} for bits in (0, 4, 4, 4 | 8, 4 | 128, 128)
    ]
    metrics_df = create_small_df(spark, rows, "failure_bits bigint, n_words bigint")
    ablations_by_rule = {
        row[0]: tuple(row[1:])
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations_by_rule["many_symbols"] == (True, 4, 3, 30, 0)
    assert ablations_by_rule["mostly_capitals"] == (True, 1, 0, 0, 4)
    assert ablations_by_rule["repeated_lines"] == (False, 2, 1, 10, 0)
    assert ablations_by_rule["stuttering"] == (True, 0, 0, 0, None)
    changes_df = quality.compare_policies(metrics_df, quality.STANDARD, quality.STRICT)
    assert_same_rows(
        changes_df,
        [(True, True, 1, 10, 0), (True, False, 1, 10, 128), (False, False, 4, 40, 140)],
    )


def test_empty_table(spark):
    metrics_df = quality.write_quality_metrics(create_documents_df(spark, []))
    assert metrics_df.isEmpty() and quality.compute_rule_ablations(metrics_df).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_statement(verdicts_df, "quality_verdicts", sample_dir)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).where("NOT base_failed")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_ablations_and_policy_changes_match_direct_rule_evaluation(spark, sample_dir):
    rule_exprs = [
        f"{failure_condition} AS {rule}"
        for rule, failure_condition in quality.RULES.items()
    ]
    rule_results = (
        queries.quality_verdicts(spark, sample_dir).selectExpr(*rule_exprs).collect()
    )

    def count_passing(rules):
        return sum(not any(row[rule] for rule in rules) for row in rule_results)

    expected = [
        (
            policy.version,
            rule,
            count_passing(set(policy.rules) - {rule})
            - count_passing({*policy.rules, rule}),
        )
        for policy in queries.POLICIES
        for rule in quality.RULES
    ]
    assert_same_rows(
        queries.quality_ablations(spark, sample_dir).select(
            "policy", "rule", "decided_docs"
        ),
        expected,
    )
    retained_counts_df = (
        queries.quality_policy_changes(spark, sample_dir)
        .where("kept_after")
        .select("policy", "docs")
    )
    assert_same_rows(
        retained_counts_df,
        [
            (policy.version, count_passing(policy.rules))
            for policy in queries.POLICIES[1:]
        ],
    )
