"""Test the quality ledger against reference SQL, and policies against per-document evaluation."""

import duckdb
import numpy as np

from shelfline.llm import quality, queries, sql
from shelfline.llm.tables import load_corpus
from tests.llm.corpus import documents, prose
from tests.support import assert_rows_equal, get_data_dir, read_table_rows


def assert_ledger_matches_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents", load_corpus(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(sql.QUALITY_FILTER_AUDIT).to_arrow_table()
    actual_df = queries.quality_ledger(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected)


def test_ledger_matches_sql_on_sample_data(spark):
    assert_ledger_matches_sql(spark, get_data_dir("sf0.01"))


def test_ledger_matches_sql_on_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_ledger_matches_sql(spark, str(tmp_path))
    assert (
        quality.compute_quality_metrics(odd_docs).where("n_words >= 0").count()
        == odd_docs.count()
    )


def test_value_at_threshold_passes(spark):
    repeated_text = f"{prose(1, 9)} {prose(2, 20)} {prose(1, 9)}"
    texts = [
        prose(0, 19),
        prose(0, 20),
        f"{repeated_text} {prose(3, 21)}",
        f"{repeated_text} {prose(3, 22)}",
    ]
    actual_df = quality.apply_policy(
        quality.compute_quality_metrics(documents(spark, texts)), quality.BASE_POLICY
    )
    expected = [(0, 0, False), (1, 0, True), (2, 18, False), (3, 18, True)]
    assert_rows_equal(actual_df.select("doc_id", "n_repeat_words", "kept"), expected)


def test_standard_policy_agrees_with_labels(spark):
    data_dir = get_data_dir("sf0.1")
    quality_labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(data_dir, "labels")
    }
    rows = queries.quality_ledger(spark, data_dir).where("NOT base_failed").collect()
    assert (
        np.mean([row.kept for row in rows if quality_labels.get(row.doc_id) == 1])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in rows if quality_labels.get(row.doc_id) == 0])
        <= 0.05
    )


def test_ablations_match_reevaluation_without_each_rule(spark):
    data_dir = get_data_dir("sf0.01")
    ledger_pdf = (
        queries.quality_ledger(spark, data_dir)
        .select("failure_bits", "n_words")
        .toPandas()
    )
    failure_bits, word_counts = ledger_pdf.to_numpy().T

    def passes_policy(
        policy: quality.QualityPolicy, bitmasks: np.ndarray
    ) -> np.ndarray:
        warning_counts = np.bitwise_count(bitmasks & policy.warning)
        return (bitmasks & policy.fatal == 0) & (warning_counts <= policy.tolerance)

    expected = []
    for policy in quality.POLICIES:
        for rule, bit in quality.RULE_BITS.items():
            failing = failure_bits[failure_bits & bit != 0]
            passed = passes_policy(policy, failure_bits)
            recovered = passes_policy(policy, failure_bits & ~bit) & ~passed
            implied_bits = np.bitwise_and.reduce(failing) if len(failing) else None
            stats = (
                len(failing),
                passed.sum(),
                recovered.sum(),
                word_counts[recovered].sum(),
                implied_bits,
            )
            expected.append((policy.version, rule, *stats))
    assert_rows_equal(queries.quality_ablations(spark, data_dir), expected)


def test_empty_input_returns_empty_ledger(no_docs):
    assert_rows_equal(
        quality.apply_policy(quality.compute_quality_metrics(no_docs)), []
    )
    assert_rows_equal(
        quality.compute_ablations(quality.compute_quality_metrics(no_docs)), []
    )
