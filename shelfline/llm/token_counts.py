"""Count tokens under a unigram vocabulary, using a trie to reuse work across common prefixes.

A pre-token is a word prefixed with the word-start marker. The best segmentation of a prefix is
independent of its suffix, so its forward score is computed once per trie node. Each task builds
its trie from the distinct pre-tokens in its own batches, so no shuffle is needed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfline.llm.documents import iter_batch_slices, with_fields

COUNTS_SCHEMA = "n_words long, n_tokens long, log_prob double"
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Unknown characters get the minimum piece score minus this penalty, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

MAX_BATCH_BYTES = 2**24
WORDS_PER_TRIE = 20_000

# Beyond this depth, the remaining suffix is stored as one edge instead of a node per character.
TRIE_DEPTH = 24

# Sentinel key that stores a piece's score on its terminal node in the piece trie.
SCORE_KEY = ""

# A partially matched piece: (piece trie node, score before the piece, token count before it).
PartialMatch = tuple[dict, float, int]


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log probabilities.

    An unknown character counts as one token, or as one per UTF-8 byte with ``byte_fallback``.
    """

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file, which is only read on the driver.

        Unigram scores are used as is. BPE merge ranks are converted to probabilities using
        Zipf's law, so the resulting token counts only approximate those of BPE.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            total = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, any(map(model.is_byte, range(len(model)))))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words`` and the best segmentation's ``n_tokens`` and ``log_prob`` to ``docs``.

    Whitespace only delimits words and adds no tokens. Texts and words are never truncated, and
    null or empty text yields zeros. Ties go to the segmentation with the fewest tokens. All rows
    are preserved, and existing columns with these three names are overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = _Segmenter(**broadcast_vocab.value)
        for texts in batches:
            counts = [
                _count_batch_tokens(texts[chunk], segmenter)
                for chunk in iter_batch_slices(texts, MAX_BATCH_BYTES)
            ]
            yield pa.concat_arrays(counts)

    return with_fields(docs, F.arrow_udf(count_tokens_udf, COUNTS_SCHEMA)("text"))


def aggregate_token_counts(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``count_tokens`` output by ``keys`` into totals and ``tokens_per_word``."""
    totals = token_counts.groupBy(*keys).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_words").alias("n_words"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return totals.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


class _Segmenter:
    """The Viterbi forward pass of a unigram model, run over a trie of pre-tokens."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._pieces = {}
        for piece, score in scores.items():
            _get_or_create_node(self._pieces, piece)[SCORE_KEY] = score

    def segment(self, words: Sequence[str]) -> np.ndarray:
        """Return one (score, token count) row per word. ``words`` must be distinct."""
        trie = {}
        for index, word in enumerate(words):
            _get_or_create_node(trie, WORD_START + word[:TRIE_DEPTH])[
                word[TRIE_DEPTH:]
            ] = index
        results = [None] * len(words)
        stack = [(trie, [(self._pieces, 0.0, 0)])]
        while stack:
            node, parent_state = stack.pop()
            for edge, child in node.items():
                state = parent_state
                for character in edge:
                    state = self._advance(state, character)
                if isinstance(child, dict):
                    stack.append((child, state))
                else:
                    results[child] = state[-1][1:]
        return np.array(results)

    def _advance(self, state: list[PartialMatch], character: str) -> list[PartialMatch]:
        """Extend partial matches by one character and append a new match with the best score."""
        _, best_score, best_count = state[-1]
        best_score += self._unknown
        best_count += len(character.encode()) if self._byte_fallback else 1
        next_state = []
        for node, score, count in state:
            if node := node.get(character):
                next_state.append((node, score, count))
                if (
                    SCORE_KEY in node
                    and (candidate_score := score + node[SCORE_KEY]) >= best_score
                ):
                    if candidate_score > best_score or count < best_count:
                        best_score = candidate_score
                        best_count = count + 1
        next_state.append((self._pieces, best_score, best_count))
        return next_state


def _get_or_create_node(trie: dict, path: str) -> dict:
    """Return the trie node at ``path``, creating any missing nodes."""
    for character in path:
        trie = trie.get(character) or trie.setdefault(character, {})
    return trie


def _count_batch_tokens(texts: pa.Array, segmenter: _Segmenter) -> pa.StructArray:
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    # Sort so that words with a common prefix end up in the same trie.
    sorted_ids = pc.sort_indices(words.dictionary).to_numpy()
    word_stats = np.ones((3, len(sorted_ids)))
    for start in range(0, len(sorted_ids), WORDS_PER_TRIE):
        chunk = sorted_ids[start : start + WORDS_PER_TRIE]
        word_stats[1:, chunk] = segmenter.segment(
            words.dictionary.take(chunk).to_pylist()
        ).T
    # Ignore the empty strings produced by splitting empty text or leading/trailing whitespace.
    word_stats[:, pc.binary_length(words.dictionary).to_numpy() == 0] = 0
    word_ids = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()[:-1]
    n_words, log_prob, n_tokens = (
        np.add.reduceat(row[word_ids], offsets) for row in word_stats
    )
    columns = [n_words.astype(np.int64), n_tokens.astype(np.int64), log_prob]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "log_prob"])
