"""Queries that run the corpus operators on a data directory's tables with default settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import quality
from shelfline.llm.decontamination import flag_leaks
from shelfline.llm.extraction import extract_main_text
from shelfline.llm.language import fit_languages, identify_languages
from shelfline.llm.line_dedup import dedup_lines
from shelfline.llm.mixing import cyclic_weights, mix_sources
from shelfline.llm.sampling import in_fold
from shelfline.llm.simhash import find_near_duplicate_groups
from shelfline.llm.tables import load_corpus
from shelfline.llm.token_counts import Vocabulary, count_tokens
from shelfline.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

# Vocabulary file loaded from ``TOKENIZER_DIR`` when no path is given.
DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs = load_corpus(spark, sf_dir, "documents")
    flagged = flag_leaks(docs, load_corpus(spark, sf_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = load_corpus(spark, sf_dir, "documents").withColumn("held_out", in_fold(2, 4))
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines."""
    return dedup_lines(load_corpus(spark, sf_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third from training."""
    docs = load_corpus(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, load_corpus(spark, sf_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and standard policy results."""
    metrics = quality.compute_quality_metrics(load_corpus(spark, sf_dir, "documents"))
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failure_bits"))
    result = quality.apply_policy(metrics.withColumn("base_failed", base_failed))
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_cols += ["base_failed", "kept"]
    return result.select(
        *first_cols, *(name for name in result.columns if name not in first_cols)
    )


def quality_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents and words that disabling each quality rule would recover, per policy."""
    return quality.compute_ablations(
        quality.compute_quality_metrics(load_corpus(spark, sf_dir, "documents"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words used from each document in a mix with source weights cycling 1, 2, 3."""
    docs = load_corpus(spark, sf_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs)).usage()


def token_counts(
    spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and tokens, using a SentencePiece vocabulary."""
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    vocabulary = Vocabulary.from_sentencepiece(path)
    counts = count_tokens(load_corpus(spark, sf_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "log_prob")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template."""
    return extract_main_text(load_corpus(spark, sf_dir, "pages"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load_corpus(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
