"""Tests for source mixing: iterative target allocation and round-tripping of the mixed text."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.llm.mixing import MixSettings, cyclic_weights, mix_sources, permute_index
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, split_words
from tests.support import assert_rows_equal, get_data_dir, read_table_rows

SMALL_BLOCKS = MixSettings(block_words=8, shard_blocks=50)

# Each word encodes its document ID and position. Source "tiny" is too small to meet its quota.
LABELLED_DOCS = [
    (n, " ".join(f"{n}.{position}" for position in range(n % 37)), "en", source)
    for n, source in enumerate(
        ["big"] * 150 + ["mid"] * 60 + ["tiny"] * 4 + [None] * 40
    )
]


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: n % 3 + 1 for n, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3.0 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_usage_matches_targets(usage_df, docs: list[tuple]) -> None:
    sizes = defaultdict(int)
    sampled_counts = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (i, len(split_words(text)), sizes[s], targets[s], s) for i, text, s in docs
    ]
    assert_rows_equal(usage_df.drop("taken"), expected)
    for row in usage_df.collect():
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_each_source_meets_target_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table_rows(data_dir, "documents")
    ]
    assert_usage_matches_targets(queries.source_mix(spark, data_dir), docs)


def test_edge_case_rows_are_treated_as_separate_documents(odd_docs):
    mix = mix_sources(odd_docs, cyclic_weights(odd_docs))
    assert_usage_matches_targets(
        mix.usage(),
        [(d[0], d[1], d[3] if d[3:] else None) for d in EDGE_CASE_DOCUMENTS],
    )
    word_count = sum(len(split_words(row.text)) for row in mix.passages().collect())
    assert word_count == mix.usage().agg(F.sum("taken")).first()[0]


def test_block_contents_match_usage_counts(spark, nothing_is_small):
    docs_df = table(spark, "documents", LABELLED_DOCS)
    mix = mix_sources(docs_df, cyclic_weights(docs_df), SMALL_BLOCKS)
    assert_usage_matches_targets(
        mix.usage(), [(n, text, source) for n, text, _, source in LABELLED_DOCS]
    )
    blocks = mix.blocks().orderBy("shard", "slot").collect()
    assert [(b.shard, b.slot) for b in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert all(len(block.text.split()) == block.n_words <= 8 for block in blocks)
    assert sum(block.n_words < 8 for block in blocks) <= len(
        {(b.source, b.epoch) for b in blocks}
    )
    epoch_word_counts = Counter(
        (block.epoch, word) for block in blocks for word in block.text.split()
    )
    assert set(epoch_word_counts.values()) == {1}
    sampled_counts = Counter(int(word.split(".")[0]) for _, word in epoch_word_counts)
    assert_rows_equal(
        mix.usage().select("doc_id", "taken"),
        [(d[0], sampled_counts[d[0]]) for d in LABELLED_DOCS],
    )
    mid_fraction = np.mean([block.source == "mid" for block in blocks])
    mid_per_shard = [
        sum(b.source == "mid" for b in blocks if b.shard == shard)
        for shard in range(10)
    ]
    assert (
        0.3
        < np.std(mid_per_shard) / np.sqrt(50 * mid_fraction * (1 - mid_fraction))
        < 2
    )


def test_mix_is_deterministic_per_seed_and_excludes_unweighted_sources(spark):
    docs_df = table(spark, "documents", LABELLED_DOCS)
    weights_df = spark.createDataFrame(
        [("big", 1), ("mid", 1), ("tiny", 0)], ["source", "weight"]
    )
    baseline, repartitioned, reseeded = (
        mix_sources(df, weights_df, MixSettings(0.5, block_words=8, seed=seed))
        .usage()
        .collect()
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert set(baseline) == set(repartitioned) != set(reseeded)
    assert {row.source for row in baseline if row.taken} == {"big", "mid"}


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_permute_index_yields_each_index_once(spark, size):
    permuted_col = permute_index(F.col("id"), F.lit(size), F.lit(5))
    indices = [row[0] for row in spark.range(size).select(permuted_col).collect()]
    assert sorted(indices) == [*range(size)]
    assert size < 97 or abs(np.corrcoef(indices, range(size))[0, 1]) < 0.3


def test_empty_input_returns_empty_mix(no_docs):
    assert_rows_equal(mix_sources(no_docs, cyclic_weights(no_docs)).usage(), [])
