"""Build a training mix from raw documents in five stages, each reading the previous output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the toxicity labels and the benchmark. All stages except the last preserve the input columns.
Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.decontamination import decontaminate
from shelfline.llm.documents import WORD_PATTERN, with_fields
from shelfline.llm.line_dedup import dedup_lines
from shelfline.llm.mixing import cyclic_weights, mix_sources
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.tables import load_corpus
from shelfline.llm.toxicity import drop_toxic, fit_toxicity
from shelfline.session import build_session
from shelfline.workspace import materialize_with_stats


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags.

    Null texts are scored as empty strings, and duplicate rows get the same prediction.
    If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, load_corpus(spark, sf_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. Null and blank texts pass through, and
    duplicate rows remain identical; the next stage handles both cases.
    """
    original_row = F.struct("*").withField("text", F.lit("")).alias("given")
    deduplicated = dedup_lines(docs.select("doc_id", "text", original_row))
    is_unchanged = F.col("n_removed") == 0
    retained_docs = deduplicated.filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(is_unchanged, F.col("given.n_chars")).otherwise(F.length("text"))
    return with_fields(
        retained_docs, F.struct("text", n_chars.alias("n_chars")), F.col("given")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Duplicate rows form a single cluster, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, load_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the passages of a mix whose source weights cycle through 1, 2, 3 (null source last).

    Rows include ``doc_id`` and ``text``; ``shard``, ``slot`` and ``at`` define the read order.
    Null and empty texts produce no passages, and duplicate rows count as separate documents.
    """
    return mix_sources(docs, cyclic_weights(docs)).passages()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory."""
    docs = load_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_stats(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Turn a folder of documents into a training mix."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="holds the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the passages of the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
