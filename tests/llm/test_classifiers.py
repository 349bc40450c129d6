"""Tests for the language and toxicity classifiers, evaluated on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from shelfline.llm import language, queries, toxicity
from tests.llm.corpus import LONG_TEXT, documents, prose, table, add_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir, read_table_rows

ALPHABET = "abcdefghijklmnopqrstuvwxyzäöüßéèñ"


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_language_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = queries.language_predictions(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_distinguishes_similar_languages_and_flags_mixed_text_as_ambiguous(spark):
    # Each synthetic language shares three quarters of its alphabet with the next.
    alphabets = {f"l{n}": ALPHABET[2 * n : 2 * n + 8] for n in range(10)}
    train_rows = [
        (n, prose(n, 60, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(40)
    ]
    model = language.fit_languages(
        table(spark, "documents", train_rows), examples_per_language=25
    )
    mixed_text = (
        f"{prose('one', 50, alphabets['l1'])} {prose('other', 50, alphabets['l8'])}"
    )
    foreign_prefix_text = f"{prose('start', 6_000, alphabets['l0'])} {prose('rest', 40_000, alphabets['l9'])}"
    texts = [
        *(prose("new", 20, alphabet) for alphabet in alphabets.values()),
        foreign_prefix_text,
        mixed_text,
    ]
    rows = (
        language.identify_languages(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows[:-1]] == [*alphabets, "l9"]
    assert [row.ambiguous for row in rows] == [False] * 11 + [True]
    assert {rows[-1].lang_pred, rows[-1].runner_up} == {"l1", "l8"}


@pytest.mark.parametrize("languages", [2, 3, 6, 7, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(languages):
    codebook = language.codewords(languages)
    assert all((a != b).mean() >= 0.5 for a, b in combinations(codebook, 2))


def test_decoding_corrects_single_bit_errors_and_flags_ties():
    codebook = language.codewords(4)
    model = language.LanguageModel(
        [*"abcd"], codebook, np.zeros((1, 7)), np.full((4, 7), 1 / 7)
    )
    assert {
        model.decode(codebook[2] * (1 - 2 * error_mask))[0] for error_mask in np.eye(7)
    } == {"c"}
    assert model.decode(np.zeros(7)) == ("a", 0.25, "b", True)


def test_language_is_undetermined_only_for_texts_without_letters(odd_docs):
    rows = language.identify_languages(
        odd_docs, language.fit_languages(odd_docs)
    ).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        allowed = (
            {"en", "fr", "de"} if any(map(str.isalpha, row.text or "")) else {"und"}
        )
        assert row.lang_pred in allowed and 0 <= row.score <= 1 and row.share == "mine"


def test_handles_empty_and_single_language_training_sets(spark, no_docs):
    docs_df = documents(spark, ["some words"])
    empty_model = language.fit_languages(no_docs)
    assert_rows_equal(language.identify_languages(no_docs, empty_model), [])
    assert language.identify_languages(docs_df, empty_model).first().lang_pred == "und"
    monolingual_model = language.fit_languages(
        table(spark, "documents", [(1, "ein Wort", "de")])
    )
    assert (
        language.identify_languages(docs_df, monolingual_model).first().lang_pred
        == "de"
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_table_rows(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        np.mean(
            [row.predicted for row in held_out_rows if true_labels.get(row.doc_id) == 1]
        )
        >= 0.75
    )
    assert (
        np.mean(
            [row.predicted for row in held_out_rows if true_labels.get(row.doc_id) == 0]
        )
        <= 0.005
    )


def test_sharded_training_learns_sparse_skip_gram_model_robust_to_padding(spark):
    # The synthetic insult is toxic in only one of these two word orders.
    phrases = ["zorg {} blat", "blat {} zorg"]
    texts = [
        f"{prose(n, 15, 'abc')} {phrases[n % 2].format(prose(-n, 1))}"
        for n in range(900)
    ]
    labels_df = table(spark, "labels", [(n, 1, n % 2) for n in range(900)])
    config = toxicity.FtrlConfig(examples_per_label=400, shard_chars=40_000)
    model = toxicity.fit_toxicity(documents(spark, texts), labels_df, config)
    assert len(model.slots) < 50
    assert (
        model.score(f"{LONG_TEXT} Blat, you ZORG!") > 0.7 > model.score("zorg you blat")
    )
    retrained_model = toxicity.fit_toxicity(
        documents(spark, texts).repartition(5), labels_df, config
    )
    assert retrained_model.weights.tolist() == model.weights.tolist()


def test_ftrl_matches_published_update_rule():
    config = toxicity.FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=0.1, epochs=3)
    z = grad_sq_sum = weight = 0
    for _ in range(3):
        gradient = (1 / (1 + np.exp(-2 * weight)) - 1) * 2
        z += (
            gradient
            - (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / 0.5 * weight
        )
        grad_sq_sum += gradient**2
        weight = -(z - np.sign(z) * 0.2) / ((1 + np.sqrt(grad_sq_sum)) / 0.5 + 0.1)
    fitted_weights = config.fit([np.array([0])], np.array([True]), np.array([2.0, 1.0]))
    assert fitted_weights.tolist() == pytest.approx([weight, 0], rel=1e-5)


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, odd_docs):
    label_rows = [
        (5, 1, 1),
        (5, 1, 0),
        (None, 1, 1),
        (1, 1, 1),
        (2, 0, 0),
        (6, 1, 0),
        (8, 1, None),
    ]
    model = toxicity.fit_toxicity(
        odd_docs, add_conflicting_columns(table(spark, "labels", label_rows))
    )
    scored_df = toxicity.score_toxicity(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_toxicity_model_trained_without_labels_drops_no_documents(
    spark, odd_docs, no_docs
):
    model = toxicity.fit_toxicity(no_docs, table(spark, "labels", []))
    assert_rows_equal(toxicity.drop_toxic(odd_docs, model), odd_docs)
    assert_rows_equal(toxicity.score_toxicity(no_docs, model), [])
