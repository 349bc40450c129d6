"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit has a binary classifier over hashed character
n-grams. The predicted language is the one whose codeword has the lowest loss against the
classifier outputs, with each bit weighted by its reliability for that language. This is the
loss-weighted decoding of Escalera et al., "On the Decoding Process in Ternary Error-Correcting
Output Codes" (2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import code_points, per_text, with_fields
from shelfline.llm.sampling import sample_per_label
from shelfline.workspace import materialize_with_stats

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)

MAX_NGRAM_LENGTH = 3
HASH_BUCKET_BITS = 16
NUM_HASH_BUCKETS = 2**HASH_BUCKET_BITS
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_PER_CHUNK = 2**15
UNSEEN_FREQUENCY = 1e-6

EXAMPLES_PER_LANGUAGE = 5_000
NUM_COUNT_SHARDS = 16
MAX_LANGUAGES = 500
MIN_HADAMARD_CODE_LENGTH = 32
MAX_EXHAUSTIVE_CODE_LANGUAGES = 6

# Softmax scale applied to the losses, and the minimum confidence gap for an unambiguous result.
SCORE_SCALE = 6.0
AMBIGUITY_MARGIN = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``reliability`` have shape (languages, bits), and ``weights`` has shape
    (hash buckets, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray | None:
        """Return each bit's margin (typically near -1 or 1), or None if the text has no letters."""
        total = np.zeros(self.weights.shape[1])
        n_ngrams = 0
        for buckets in hash_ngrams(text):
            total += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            n_ngrams += len(buckets)
        return total / n_ngrams if n_ngrams else None

    def decode(self, margins: np.ndarray | None) -> tuple[str, float, str | None, bool]:
        """Return the predicted language, its confidence, the runner-up and an ambiguity flag."""
        if margins is None or not self.languages:
            return UNDETERMINED, 0.0, None, True
        losses = (self.reliability * np.exp(-self.codewords * margins.clip(-2, 2))).sum(
            axis=1
        )
        confidence = np.exp(SCORE_SCALE * (losses.min() - losses))
        confidence /= confidence.sum()
        best, *others = np.argsort(losses, kind="stable")[:2]
        if not others:
            return self.languages[best], 1.0, None, False
        ambiguous = bool(confidence[best] - confidence[others[0]] < AMBIGUITY_MARGIN)
        return (
            self.languages[best],
            float(confidence[best]),
            self.languages[others[0]],
            ambiguous,
        )


def fit_languages(
    docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using about ``examples_per_language`` rows per label.

    Languages with fewer rows use all of them. Rows with a null language or no letters are ignored,
    and duplicate examples count once. Raises ``ValueError`` for more than ``MAX_LANGUAGES``
    languages, to bound the size of the broadcast model.
    """
    labelled = docs.select("doc_id", "text", "lang")
    sample = sample_per_label(labelled, "lang", examples_per_language, "doc_id", "text")
    examples = (
        sample.filter(F.col("text").rlike(r"\p{L}")).select("text", "lang").distinct()
    )
    examples = materialize_with_stats(examples)
    label_rows = examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    languages = sorted(row.lang for row in label_rows)
    label_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    indexed = examples.select("text", label_index.alias("language"))
    codebook = codewords(len(languages))
    weights = _fit_bit_classifiers(_count_ngrams(indexed, len(languages)), codebook)
    unweighted = LanguageModel(languages, codebook, weights, np.ones_like(codebook))
    return replace(
        unweighted, reliability=_estimate_bit_reliability(indexed, unweighted)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` to ``docs``.

    Predictions use the full text and no other column. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no languages. Ties resolve to the first
    language in code-point order and are flagged as ambiguous. All rows are preserved, and
    existing columns with these four names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(text: str) -> tuple:
        local_model = LanguageModel(**broadcast_model.value)
        return local_model.decode(local_model.margins(text))

    return with_fields(docs, per_text(predict, PREDICTION_SCHEMA)("text"))


def codewords(n_languages: int) -> np.ndarray:
    """Build a -1/1 codebook with one row per language; rows differ in at least half their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and the
    rows of a Hadamard matrix otherwise.
    """
    rows = np.arange(n_languages)[:, None]
    if n_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 2 ** max(n_languages - 1, 1)) >> rows & 1
    else:
        length = max(MIN_HADAMARD_CODE_LENGTH, 1 << (n_languages - 1).bit_length())
        bits = np.bitwise_count(np.arange(1, length) & rows) & 1
    return 1.0 - 2 * bits


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash bucket indices of a text's character n-grams, in chunks.

    The text is lowercased, and each run of non-letters is collapsed to a single space.
    """
    chars = code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(chars.view("U1"))
    if not is_letter.any():
        return
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    chars = np.where(is_letter, chars, np.uint32(ord(" ")))[keep_mask]
    for start in range(0, len(chars), CHARS_PER_CHUNK):
        hashes = np.zeros(min(CHARS_PER_CHUNK, len(chars)), np.uint32)
        buckets = []
        for offset in range(start, start + MAX_NGRAM_LENGTH):
            next_chars = chars[offset : offset + CHARS_PER_CHUNK]
            hashes = (hashes[: len(next_chars)] + next_chars) * NGRAM_MULTIPLIER
            hashes ^= hashes >> 15
            buckets.append(hashes >> 32 - HASH_BUCKET_BITS)
        yield np.concatenate(buckets)


def _count_ngrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    """Count n-grams per language and hash bucket. Only this fixed-size table is collected."""

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(NUM_HASH_BUCKETS, np.int64)
            for text in batch["text"]:
                for buckets in hash_ngrams(text.as_py()):
                    np.add.at(counts, buckets, 1)
            nonzero_buckets = np.flatnonzero(counts)
            flat_indices = (
                batch["language"][0].as_py() * NUM_HASH_BUCKETS + nonzero_buckets
            )
            yield pa.record_batch({"cell": flat_indices, "n": counts[nonzero_buckets]})

    sharded = examples.withColumn(
        "share", F.pmod(F.xxhash64("text"), F.lit(NUM_COUNT_SHARDS))
    )
    partial_counts = sharded.groupBy("language", "share").applyInArrow(
        count_shard, "cell long, n long"
    )
    return _collect_matrix(
        partial_counts.groupBy("cell").sum("n"), n_languages, NUM_HASH_BUCKETS
    )


def _fit_bit_classifiers(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Fit per-bit linear weights that map each language's n-gram frequencies to its codeword.

    Each bit's weights are a least-squares combination of the languages' log n-gram frequencies.
    """
    if not len(counts):
        return np.zeros((NUM_HASH_BUCKETS, codebook.shape[1]), np.float32)
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    smoothed = frequencies + UNSEEN_FREQUENCY
    log_ratios = np.log(smoothed / smoothed.min(axis=0)).T
    coefficients = np.linalg.lstsq(frequencies @ log_ratios, codebook, rcond=1e-6)[0]
    return np.ascontiguousarray(log_ratios @ coefficients, np.float32)


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's accuracy per language, normalized to sum to 1 for each language."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(vars(model))
    margins = per_text(
        lambda text: LanguageModel(**broadcast_model.value).margins(text),
        "array<double>",
    )
    n_languages, n_bits = model.codewords.shape
    outputs = examples.select(
        "language", F.posexplode_outer(margins("text")).alias("bit", "out")
    )
    by_cell = outputs.groupBy(F.expr(f"language * {n_bits} + coalesce(bit, 0) AS cell"))
    positive_rate = _collect_matrix(
        by_cell.agg(F.expr("count_if(out > 0) / count(*)")), n_languages, n_bits
    )
    accuracy = np.where(model.codewords > 0, positive_rate, 1 - positive_rate).clip(
        min=1e-3
    )
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _collect_matrix(cells: DataFrame, n_rows: int, n_cols: int) -> np.ndarray:
    """Collect (flat index, value) rows into a dense matrix on the driver."""
    indices, values = cells.toArrow().columns
    matrix = np.zeros(n_rows * n_cols)
    matrix[indices.to_numpy()] = values.to_numpy()
    return matrix.reshape(n_rows, n_cols)
