"""Test SimHash grouping and union-find against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelfline.llm import queries, simhash
from shelfline.llm.bits import BITS
from shelfline.llm.union_find import union_find
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    prose,
    find_connected_components,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir, collect_rows, read_table_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + 3]).encode(), 42):064b}"
        for i in shingle_starts
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("0" + "".join(bits), 2)


def reference_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    group_ids = find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprint:016x}", group_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    expected = reference_duplicate_groups(
        [(d["doc_id"], d["text"]) for d in read_table_rows(data_dir, "documents")]
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)


def test_edit_chains_are_grouped_with_salted_joins(spark, nothing_is_small):
    texts = [prose("chain", 600)]
    for step in range(40):
        texts += [replace_random_words(texts[-1], step, 1)] * 2
    actual_df = simhash.find_near_duplicate_groups(documents(spark, texts)).drop(
        "fingerprint"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, group_id)
            for doc_id, _, group_id in reference_duplicate_groups([*enumerate(texts)])
        ],
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 256), (3, 8), (1, 2), (4, 64)])
def test_finds_all_near_duplicate_pairs_in_dense_cluster(spark, distance, cell_size):
    rng = random.Random(1)
    flippable_bits = [*BITS[:9], *BITS[-3:]]
    fingerprints = {
        0x5A5A1234ABCD77 ^ sum(rng.sample(flippable_bits, rng.randint(0, 6)))
        for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(
            collect_rows(
                simhash.find_near_duplicate_pairs(fingerprints_df, distance, cell_size)
            )
        )
        == expected
    )


def test_union_find_merges_chains_and_stars_across_blocks(spark):
    chain = random.Random(2).sample(range(-500, 500), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (3000, 3000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(16)
    actual_df = union_find(edges_df, block_links=60)
    assert_rows_equal(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_assigns_fingerprint_and_group_to_each_edge_case_row(odd_docs):
    rows = collect_rows(simhash.find_near_duplicate_groups(odd_docs))
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows
    ]
    group_ids = [1, 1, 1, 4, 5, 5, 5, 5, 1, 6, 7, 8, -9]
    expected = [
        (d[0], reference_fingerprint(d[1]), group_id)
        for d, group_id in zip(EDGE_CASE_DOCUMENTS, group_ids)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -9,
        1,
        4,
        5,
        5,
        6,
        7,
        8,
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert_rows_equal(simhash.find_near_duplicate_groups(no_docs), [])
