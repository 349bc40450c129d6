"""Toxicity scoring with sparse logistic regression trained by FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013):
learning rates are per feature, and L1 regularization keeps nearly all weights at exactly zero.
Features are hashed unigrams, bigrams and skip-grams. They are not normalized by text length,
so padding toxic content with benign text does not dilute it.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfline.llm.documents import (
    Batches,
    per_text,
    release_memory,
    sorted_unique,
    with_fields,
)
from shelfline.llm.sampling import sample_per_label
from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

TOKEN_PATTERN = re.compile(r"\w+")
THRESHOLD = 0.7

# Weight layout: ``NUM_HASH_BUCKETS`` unigram buckets, as many word-pair buckets, then the bias.
HASH_BITS = 22
NUM_HASH_BUCKETS = 2**HASH_BITS
BIAS_INDEX = 2 * NUM_HASH_BUCKETS
PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Distances between the words of a pair: 1 gives bigrams, and larger gaps give skip-grams.
PAIR_GAPS = (1, 2, 3)

# Downweight pair features: each word appears in six pairs, which would dominate its unigram.
PAIR_VALUE = 0.25

# Additive smoothing: the number of pseudo-documents of average toxicity added to each feature.
PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters and training settings.

    Training samples about ``examples_per_label`` documents per label, or uses all of them if
    there are fewer. Examples are partitioned into shards of about ``shard_chars`` characters.
    The shards are trained in parallel and their weights are averaged.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 8
    examples_per_label: int = 30_000
    shard_chars: int = 40_000_000

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as feature indices, with one fixed value per feature."""
        z, grad_sq_sum = np.zeros((2, len(values)), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices = examples[i].astype(np.intp)
                active_z = z[indices]
                active_sq_sum = grad_sq_sum[indices]
                active_values = values[indices]
                weights = self._weights(active_z, active_sq_sum)
                error = _sigmoid(float(weights @ active_values)) - float(labels[i])
                gradient = error * active_values
                grad_sq_sum[indices] = new_sq_sum = active_sq_sum + gradient * gradient
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(active_sq_sum)) / self.alpha
                z[indices] = active_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        inverse_rates = (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        return (z.clip(-self.l1, self.l1) - z) / inverse_rates


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature indices and their nonzero weights, with at most ``BIAS_INDEX + 1`` entries."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that ``text`` is toxic."""
        if not len(self.slots):
            return 0.5
        indices = features(text)
        positions = self.slots.searchsorted(indices)
        has_weight = self.slots.take(positions, mode="clip") == indices
        return _sigmoid(self.weights[positions[has_weight]].sum())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label in ``labels``.

    Scores assume a uniform class prior, so they do not depend on the sampled class balance.
    Null IDs, labels and texts are ignored. Conflicting labels for a document resolve to toxic,
    and examples are deduplicated. With no training examples, every text scores 0.5.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = materialize_with_stats(
        doc_labels.agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
    )
    sampled = sample_per_label(doc_labels, "toxic", config.examples_per_label, "doc_id")
    labelled = lookup_join(docs.select("doc_id", "text").dropna(), sampled, ["doc_id"])
    examples = materialize_with_stats(labelled.select("text", "toxic").distinct())
    total_chars = examples.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = total_chars // config.shard_chars + 1

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _train_shard(batches, config)
        release_memory()

    hashed = examples.withColumn("order", F.xxhash64("text", "toxic"))
    sharded = hashed.withColumn("shard", F.pmod("order", F.lit(num_shards)))
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "slot int, weight double"
    )
    mean_weights = shard_weights.groupBy("slot").agg(
        F.round(F.sum("weight") / num_shards, 9).alias("weight")
    )
    table = mean_weights.toArrow().sort_by("slot")
    return ToxicityModel(table["slot"].to_numpy(), table["weight"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, where higher means more likely toxic.

    Null or empty text is scored using only the bias. An existing ``score`` column is overwritten.
    """
    return with_fields(docs, F.struct(_score_column(docs, model).alias("score")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows scoring below ``threshold``, preserving columns and duplicates."""
    return docs.filter(_score_column(docs, model) < threshold)


def features(text: str) -> np.ndarray:
    """Return the sorted, unique feature indices for a text's unigrams, word pairs and the bias."""
    tokens = map(str.encode, TOKEN_PATTERN.findall(text.lower()))
    words = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64)
    pairs = np.concatenate(
        [words[:-gap] * (2 * gap + 1) + words[gap:] for gap in PAIR_GAPS]
    )
    indices = [
        words >> 64 - HASH_BITS,
        (pairs * PAIR_HASH_MULTIPLIER >> 64 - HASH_BITS) + NUM_HASH_BUCKETS,
        [BIAS_INDEX],
    ]
    return sorted_unique(np.concatenate(indices, dtype=np.int32, casting="unsafe"))


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return per_text(
        lambda text: ToxicityModel(**broadcast_model.value).score(text), "double"
    )("text")


def _train_shard(batches: Batches, config: FtrlConfig) -> pa.RecordBatch:
    rows = [
        (sort_key.as_py(), toxic.as_py(), features(text.as_py()))
        for batch in batches
        for sort_key, toxic, text in zip(batch["order"], batch["toxic"], batch["text"])
    ]
    rows.sort(key=lambda row: row[0])
    labels = np.array([row[1] for row in rows])
    examples = [row[2] for row in rows]
    rows.clear()
    indices, values = _compute_feature_values(examples, labels, config)
    index_map = np.full(BIAS_INDEX + 1, -1, np.int32)
    index_map[indices] = np.arange(len(indices))
    for i, example in enumerate(examples):
        examples[i] = (remapped := index_map[example])[remapped >= 0]
    weights = config.fit(examples, labels, values) * values
    if labels.any() and not labels.all():
        weights[indices == BIAS_INDEX] += math.log((~labels).sum() + 1) - math.log(
            labels.sum() + 1
        )
    nonzero = weights != 0
    return pa.record_batch(
        {"slot": indices[nonzero], "weight": weights[nonzero].astype(np.float64)}
    )


def _compute_feature_values(
    examples: list[np.ndarray], labels: np.ndarray, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the features that could receive a nonzero weight.

    Each value is the feature's absolute log-count ratio (Wang and Manning, "Baselines and
    Bigrams", 2012), so L1 penalizes the few discriminative words less than common words.
    """
    counts = np.zeros((2, BIAS_INDEX + 1), np.min_scalar_type(len(examples)))
    for example, toxic in zip(examples, labels):
        counts[int(toxic), example] += 1
    indices = np.flatnonzero(counts[0] + counts[1] > 1).astype(np.int32)
    non_toxic, toxic = counts[:, indices].astype(np.float32)
    toxic_rate = float(labels.sum() + 1) / (len(labels) + 2)
    ratios = (toxic / toxic_rate + PRIOR_DOCUMENTS) / (
        non_toxic / (1 - toxic_rate) + PRIOR_DOCUMENTS
    )
    values = np.abs(np.log(ratios))
    values[indices >= NUM_HASH_BUCKETS] *= PAIR_VALUE
    values[indices == BIAS_INDEX] = 1
    # A weight is zero until its gradient sum exceeds ``l1``; the feature value bounds each gradient.
    is_candidate = values * (non_toxic + toxic) * config.epochs > config.l1
    return indices[is_candidate], values[is_candidate]


def _sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(min(-margin, 700)))
