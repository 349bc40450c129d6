"""Test token counts against a reference that segments each word independently."""

import os
import random
from functools import cache
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from shelfline.llm import queries
from shelfline.llm.token_counts import (
    WORD_START,
    Vocabulary,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, split_words
from tests.support import assert_rows_equal, get_data_dir, read_table_rows

# Integer-valued scores produce many ties between segmentations.
PIECES = [
    "".join(p) for size in (1, 2, 3) for p in product(f"{WORD_START}abcx", repeat=size)
]
SCORES = {piece: -float(random.Random(piece).randint(1, 5)) for piece in PIECES}


def reference_token_counts(docs: list[tuple], vocabulary: Vocabulary) -> list[tuple]:
    unknown_score = min(vocabulary.scores.values()) - 10
    max_piece_length = max(map(len, vocabulary.scores))

    @cache
    def segment(word: str) -> tuple[float, int]:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            fallback_tokens = (
                len(word[end - 1].encode()) if vocabulary.byte_fallback else 1
            )
            candidates = [(best[-1][0] + unknown_score, best[-1][1] - fallback_tokens)]
            for start in range(max(end - max_piece_length, 0), end):
                if (piece := word[start:end]) in vocabulary.scores:
                    candidates.append(
                        (best[start][0] + vocabulary.scores[piece], best[start][1] - 1)
                    )
            best.append(max(candidates))
        return best[-1]

    segmented = [
        (doc[0], [segment(WORD_START + w) for w in split_words(doc[1])]) for doc in docs
    ]
    return [
        (
            doc_id,
            len(words),
            -sum(n for _, n in words),
            sum((score for score, _ in words), 0.0),
        )
        for doc_id, words in segmented
    ]


def compute_token_counts(docs_df, vocabulary: Vocabulary):
    return count_tokens(docs_df, vocabulary).select(
        "doc_id", "n_words", "n_tokens", "log_prob"
    )


def test_counts_match_reference_on_sample_data_with_public_vocabulary(spark):
    data_dir = get_data_dir("sf0.001")
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_VOCABULARY)
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    expected = reference_token_counts(docs, Vocabulary.from_sentencepiece(model_path))
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)
    token_ids = SentencePieceProcessor(model_file=model_path).encode(
        [" ".join(t.split()) for _, t in docs]
    )
    assert sum(row[2] for row in expected) == pytest.approx(
        sum(map(len, token_ids)), rel=0.1
    )


def test_breaks_ties_by_fewest_tokens_and_handles_long_shared_prefixes(spark):
    stem = prose(0, 10, "abc").replace(" ", "")
    texts = [prose(n, 200, "abc") for n in range(5)] + [
        stem[:end] for end in range(20, 30)
    ]
    expected = reference_token_counts([*enumerate(texts)], Vocabulary(SCORES))
    assert_rows_equal(
        compute_token_counts(documents(spark, texts).coalesce(1), Vocabulary(SCORES)),
        expected,
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_on_edge_case_rows(odd_docs, byte_fallback):
    vocabulary = Vocabulary(SCORES, byte_fallback)
    assert_rows_equal(
        compute_token_counts(odd_docs, vocabulary),
        reference_token_counts(EDGE_CASE_DOCUMENTS, vocabulary),
    )


def test_aggregation_sums_counts_and_handles_empty_input(spark, no_docs):
    vocabulary = Vocabulary({f"{WORD_START}a": -1.5, "b": -2.5})
    counts_df = count_tokens(documents(spark, ["a ab", "abb", None]), vocabulary)
    assert_rows_equal(
        aggregate_token_counts(counts_df, "source"), [(None, 3, 3, 6, 2.0)]
    )
    assert_rows_equal(
        aggregate_token_counts(count_tokens(no_docs, vocabulary), "source"), []
    )
