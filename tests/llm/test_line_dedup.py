"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.llm.line_dedup import dedup_lines
from shelfline.llm.line_shingles import LineMatchConfig
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    prose,
    find_connected_components,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir, read_table_rows


def shingles(line: str, length: int = 8) -> set[str]:
    return {
        line[start : start + length] for start in range(max(len(line) - length + 1, 1))
    }


def jaccard(left: str, right: str, length: int = 8) -> float:
    left_shingles = shingles(left, length)
    right_shingles = shingles(right, length)
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def reference_dedup(docs: list[tuple[int, str]]) -> list[tuple[int, str]]:
    shingle_sets = {
        line: shingles(line)
        for _, text in docs
        for line in text.split("\n")
        if split_words(line)
    }
    inverted_index = defaultdict(list)
    for line, line_shingles in shingle_sets.items():
        for shingle in line_shingles:
            inverted_index[shingle].append(line)
    overlap_counts = Counter(
        pair for lines in inverted_index.values() for pair in combinations(lines, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n) >= 0.8
    ]
    components = find_connected_components(shingle_sets, edges)
    seen = set()
    result = []
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in text.split("\n"):
            if line not in components or components[line] not in seen:
                retained_lines.append(line)
            seen.add(components.get(line))
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def test_dedup_matches_reference_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    result_df = queries.deduplicated_lines(spark, data_dir)
    assert_rows_equal(result_df.select("doc_id", "text"), reference_dedup(docs))


def test_tiled_dedup_matches_reference_on_many_partially_similar_lines(
    spark, nothing_is_small
):
    base_line = prose("crowd", 80)
    variants = [replace_random_words(base_line, seed, 4) for seed in range(30)]
    lines = [
        replace_random_words(variant, (variant, n), 1)
        for variant in variants
        for n in range(4)
    ]
    texts = [f"{line}\nThe same footer everywhere" for line in lines]
    result_df = dedup_lines(documents(spark, texts).repartition(3), tile_lines=8)
    assert_rows_equal(
        result_df.select("doc_id", "text"), reference_dedup([*enumerate(texts)])
    )


@pytest.mark.parametrize("length", [1, 5, 8])
def test_similarity_matches_exact_jaccard_across_scripts_and_shingle_lengths(length):
    base_lines = [prose(1, 12), prose(2, 30, "日本語\U0001f600é"), "short", "x" * 40]
    lines = [
        line[: len(line) - n_trimmed] + "!" * (n_trimmed % 3)
        for line in base_lines
        for n_trimmed in range(0, 28, 4)
    ]
    config = LineMatchConfig(shingle_chars=length)
    expected = np.array([[jaccard(a, b, length) >= 0.8 for b in lines] for a in lines])
    assert (config.alike_across(lines[3:], lines) == expected[3:]).all()
    assert (config.alike_in_pairs(lines[:-2], lines[2:]) == expected.diagonal(2)).all()


@pytest.mark.parametrize(("words", "edits"), [(20, 1), (100, 5), (400, 21)])
def test_lsh_banding_has_high_recall_just_above_threshold(words, edits):
    pairs = [
        (line := prose(seed, words), replace_random_words(line, seed, edits))
        for seed in range(600)
    ]
    borderline_pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.85]
    left_keys, right_keys = (
        LineMatchConfig().band_keys(list(side)) for side in zip(*borderline_pairs)
    )
    assert len(borderline_pairs) > 100
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.98
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_preserves_edge_case_rows_and_input_columns(odd_docs):
    result_df = dedup_lines(odd_docs)
    assert result_df.columns == [*odd_docs.columns, "n_lines", "n_removed"]
    expected = [
        (d[0], d[1], d[1].count("\n") + 1 if d[1] else 0, 0, "mine")
        for d in EDGE_CASE_DOCUMENTS
    ]
    expected[7] = (None, "", 1, 1, "mine")
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "removed"), expected
    )


def test_removes_duplicate_lines_within_and_across_documents(spark):
    result_df = dedup_lines(documents(spark, ["a\n\nb\na\n\n", "b\nc"]))
    assert_rows_equal(
        result_df.select("text", "n_removed"), [("a\n\nb\n\n", 1), ("c", 1)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert_rows_equal(dedup_lines(no_docs), [])
