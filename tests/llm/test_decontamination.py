"""Test benchmark leak detection against brute-force scoring of every window and item pair."""

import random
import re
from collections import Counter
from math import ceil

import pytest

from shelfline.llm import queries
from shelfline.llm.bits import BITS
from shelfline.llm.decontamination import (
    decontaminate,
    find_leaks,
    flag_leaks,
    join_within_radius,
)
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    replace_random_words,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, collect_rows, read_table_rows


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    ]


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    shingles_by_item = {item_id: shingles(text) for item_id, text in items}
    item_freq = Counter(
        s
        for item_shingles in set(map(tuple, shingles_by_item.values()))
        for s in set(item_shingles)
    )

    def sum_weights(counts: Counter) -> int:
        return sum(ceil(1024 / item_freq[shingle]) * n for shingle, n in counts.items())

    leaks = []
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        shared_shingles = item_freq.keys() & doc_shingles
        for item_id, item_shingles in shingles_by_item.items():
            if not shared_shingles.isdisjoint(item_shingles):
                windows = (
                    Counter(doc_shingles[start : start + len(item_shingles)])
                    for start in range(len(doc_shingles))
                )
                max_overlap = max(
                    sum_weights(Counter(item_shingles) & window) for window in windows
                )
                if (
                    similarity := max_overlap / sum_weights(Counter(item_shingles))
                ) >= 0.8:
                    leaks.append((doc_id, item_id, similarity))
    return leaks


def test_contamination_flags_match_reference_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    items = [tuple(item.values()) for item in read_table_rows(data_dir, "benchmark")]
    leak_counts = Counter(
        doc_id for doc_id, _, _ in reference_contamination(docs, items)
    )
    assert leak_counts
    result_df = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in docs],
    )


def test_detects_edited_items_and_ignores_shared_instruction(spark, nothing_is_small):
    instruction = prose("instruction", 60)
    items = [prose(n, 20 + 7 * n) for n in range(12)]
    items += [f"{instruction} {prose(('question', n), 8)}" for n in range(10)]
    injected_texts = [
        replace_random_words(item, item, n_edits)
        for item in items[:12]
        for n_edits in (0, 1, 2, 4)
    ]
    injected_texts += [
        instruction,
        items[15],
        items[3].upper().replace(" ", ",\n"),
        items[11][:200],
    ]
    texts = [
        f"{prose(('a', n), 40)} {text} {prose(('b', n), n)}"
        for n, text in enumerate(injected_texts)
    ]
    expected = reference_contamination([*enumerate(texts)], [*enumerate(items)])
    assert {doc_id for doc_id, _, _ in expected} & {48, 49, 50, 51} == {49, 50}
    assert sum(similarity < 1 for _, _, similarity in expected) > 10
    result_df = find_leaks(
        documents(spark, texts), table(spark, "benchmark", enumerate(items))
    )
    assert_rows_equal(result_df.select("doc_id", "item_id", "similarity"), expected)


@pytest.mark.parametrize("radius", [0, 7, 17])
def test_join_matches_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    base_fingerprint = -0x123456789ABCDEF
    distances = [
        distance
        for distance in range(max(radius - 2, 0), radius + 3)
        for _ in range(100)
    ]
    rows = [
        (n, 9, base_fingerprint ^ sum(rng.sample(BITS, distance)))
        for n, distance in enumerate(distances)
    ]
    windows_df = spark.createDataFrame(rows, "n long, size long, fingerprint long")
    items_df = spark.createDataFrame(
        [(9, base_fingerprint), (8, base_fingerprint)], "size long, fingerprint long"
    )
    result_df = join_within_radius(windows_df, items_df, radius).select(
        "n", "size", "distance"
    )
    assert set(collect_rows(result_df)) == {
        (n, 9, d) for n, d in enumerate(distances) if d <= radius
    }


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "end"),
        (6, suffix),
        (5, suffix),
        (5, suffix),
    ]
    benchmark_df = add_conflicting_columns(
        table(spark, "benchmark", [*items, (None, prose(5, 30))])
    )
    rows = flag_leaks(odd_docs, benchmark_df).collect()
    assert len(rows) == odd_docs.count()
    assert {row.weight for row in rows} == {"mine"}
    leaks = sorted(
        (row.doc_id, row.n_items, row.item_id) for row in rows if row.contaminated
    )
    assert leaks == [(4, 1, 3), (5, 1, None), (5, 1, None), (6, 2, 5), (8, 1, 4)]


def test_detects_items_shorter_than_a_shingle_in_longer_documents(
    spark, nothing_is_small
):
    items = [prose(("short", length), length) for length in range(1, 6)]
    padding = prose("around", 9)
    texts = [" ".join(reversed(items[3].split())), f"{padding} {items[0]}s"]
    expected = []
    for item_id, item in enumerate(items):
        offsets_by_text = {
            item: 0,
            f"{item} {padding} {item}": 0,
            f"{padding} {item.upper()}!": 9,
        }
        for text, word_offset in offsets_by_text.items():
            expected.append((len(texts), item_id, 1, 0, word_offset))
            texts.append(text)
    result_df = find_leaks(
        documents(spark, texts), table(spark, "benchmark", enumerate(items))
    )
    assert_rows_equal(result_df, expected)


def test_detects_leaked_chunk_of_very_long_item(spark):
    words = LONG_TEXT.split()
    docs_df = documents(
        spark, [" ".join(words[-300:]), " ".join(words[:100]), prose(1, 50)]
    )
    result_df = find_leaks(docs_df, table(spark, "benchmark", [(7, LONG_TEXT)]))
    assert_rows_equal(
        result_df.select("doc_id", "item_id", "similarity", "distance"), [(0, 7, 1, 0)]
    )


def test_empty_benchmark_removes_no_documents(spark, odd_docs):
    assert_rows_equal(decontaminate(odd_docs, table(spark, "benchmark", [])), odd_docs)


def test_empty_input_returns_no_rows(spark, no_docs):
    assert_rows_equal(
        flag_leaks(no_docs, table(spark, "benchmark", [(1, prose(1, 20))])), []
    )
