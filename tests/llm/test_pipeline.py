"""Tests for the corpus pipeline and its individual stages."""

import pytest

import corpus_pipeline
from shelfline.workspace import materialize_with_stats
from tests.llm.corpus import prose, table, split_words
from tests.support import assert_rows_equal

BENCHMARK_ITEM = prose("item", 30)
FOOTER = "The same footer under every article"

# Documents with ID >= 100 are toxic: "zorg" is a made-up insult used for testing.
TEXTS = {n: prose(n, 40) + " zorg" * (n >= 100) for n in range(140)} | {
    0: f"{prose(0, 40)}\n{FOOTER}",
    1: f"{prose(1, 40)}\n{FOOTER}!",
    3: prose(2, 40),
    5: prose(4, 40).upper(),
    6: f"{prose(6, 20)} {BENCHMARK_ITEM} {prose(7, 20)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [(n, text, "en", "web", len(text)) for n, text in TEXTS.items()],
        "labels": [(n, 1, int(n >= 100)) for n in range(10, 130)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_output_contains_only_clean_words_exactly_once(spark, folder):
    passages = corpus_pipeline.run(spark, folder).orderBy("block", "at").collect()
    words_by_doc = {}
    for passage in passages:
        words_by_doc.setdefault(passage.doc_id, []).extend(passage.text.split())
    clean_words = {n: split_words(TEXTS[n]) for n in range(100) if n not in (3, 5, 6)}
    assert words_by_doc == clean_words | {1: split_words(prose(1, 40))}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, odd_docs):
    docs_df, row_counts = odd_docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_with_stats(stage(spark, docs_df, folder))
        assert docs_df.dtypes == odd_docs.dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [13, 12, 8, 8]
    word_count = sum(len(split_words(row.text)) for row in docs_df.collect())
    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs_df, folder).collect()
    assert sum(row.n_words for row in mixed_rows) == word_count


def test_remove_repeated_lines_updates_n_chars(spark, folder):
    docs_df = table(
        spark, "documents", [(1, "a\nb", "en", "web", 3), (2, "b\ncd", "en", "web", 4)]
    )
    actual_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, folder)
    assert_rows_equal(actual_df.select("text", "n_chars"), [("a\nb", 3), ("cd", 2)])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_output(spark, folder, no_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_rows_equal(materialize_with_stats(stage(spark, no_docs, folder)), [])
