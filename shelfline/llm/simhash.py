"""Near-duplicate document detection using SimHash and deletion-variant signatures.

When two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. Replacing that bit with a wildcard makes the segments equal, so an
equi-join on one-wildcard variants finds every matching pair (Zhang et al., "HmSearch", 2013).
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.llm.bits import ALL_BITS, BITS, cut
from shelfline.llm.documents import (
    document_key,
    extract_doc_id,
    with_document_key,
    per_text,
)
from shelfline.llm.union_find import union_find, with_component_min
from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_CHUNK = 2**15

# Maximum fingerprints compared pairwise in one cell (candidate bucket). Larger cells are split.
CELL_SIZE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs``.

    Fingerprints match within Hamming distance ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Text that is null or has no words gets
    fingerprint zero and is matched as usual. Text is never truncated. Duplicate rows are
    preserved, a null id is chosen only if the component has no other, and other columns are
    ignored.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", extract_doc_id("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``find_near_duplicate_groups``.

    The smallest ``doc_id`` is kept. Ties, including duplicate rows, are broken by row content.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    counts = grouped.groupBy(
        "doc", (F.col("doc") == F.col("first")).alias("stays")
    ).count()
    duplicates = materialize_with_stats(counts.filter("NOT stays OR count > 1"))
    deduped = lookup_join(
        with_document_key(docs), duplicates.select("doc"), ["doc"], "left_anti"
    )
    tied_keys = duplicates.filter("stays").select("doc")
    if not tied_keys.isEmpty():
        ties = lookup_join(
            with_document_key(docs), tied_keys, ["doc"], "left_semi"
        ).groupBy("doc")
        deduped = deduped.unionByName(
            ties.agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return deduped.select("row.*")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased, and repeated shingles count each time. Text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    counts, num_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), np.uint64)):
        counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * counts > num_shingles).view(np.int64).item()


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find all pairs ``(a, b)`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear more than once. Fingerprints that share a signature form a cell. Cells larger
    than ``cell_size`` are not compared pairwise, but split recursively on the bits not yet
    matched, with no loss of recall.
    """
    num_segments = max_distance // 2 + 1
    distinct = materialize_with_stats(fingerprints.select("fingerprint").distinct())
    cells = distinct.selectExpr("fingerprint", "0L AS cell", f"{ALL_BITS}L AS free")
    free_masks, pair_dfs = {ALL_BITS}, []
    while not pair_dfs or not cells.isEmpty():
        segment_masks = {free: cut(free, num_segments) for free in free_masks}
        cells = materialize_with_stats(_split_cells_by_signature(cells, segment_masks))
        needs_split = (F.col("size") > cell_size) & (
            F.bit_count("free") >= num_segments
        )
        pair_dfs.append(
            _verify_candidate_pairs(cells.filter(~needs_split), max_distance)
        )
        cells = cells.filter(needs_split)
        free_masks = {
            free ^ segment for free, parts in segment_masks.items() for segment in parts
        }
    return reduce(lambda acc, df: acc.union(df), pair_dfs)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash_udf = per_text(partial(fingerprint, shingle_words=shingle_words), "long")
    fingerprints = docs.select(
        "doc_id", document_key(), simhash_udf("text").alias("fingerprint")
    )
    fingerprints = materialize_with_stats(fingerprints)
    forest = union_find(find_near_duplicate_pairs(fingerprints, max_distance))
    return with_component_min(fingerprints, "fingerprint", "doc", forest)


def _long_array(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _split_cells_by_signature(
    cells: DataFrame, segment_masks: dict[int, list[int]]
) -> DataFrame:
    """Split cells into smaller ones whose members share a segment except for a ``wildcard`` bit.

    Only distinct segment values are indexed, so no signature becomes a hot key. The wildcard is
    encoded as a zero bit, so the variants at a value's zero bits all equal the value itself and
    are indexed once.
    """
    mask_map = F.map_from_arrays(
        _long_array(list(segment_masks)),
        F.array(*map(_long_array, segment_masks.values())),
    )
    members = cells.withColumn(
        "segment", F.explode(mask_map[F.col("free")])
    ).selectExpr(
        "fingerprint",
        "free ^ segment AS free",
        "xxhash64(cell, segment) AS scope",
        "fingerprint & segment AS value",
    )
    value_counts = members.groupBy("scope", "value").count()
    variants = (
        value_counts.withColumn("wildcard", F.explode(_long_array([0, *BITS])))
        .filter("if(wildcard = 0, count > 1, (value & wildcard) != 0)")
        .selectExpr("scope", "value ^ wildcard AS value", "wildcard", "count AS others")
    )
    subcells = variants.join(value_counts, ["scope", "value"]).selectExpr(
        "xxhash64(scope, value, wildcard) AS cell",
        "if(wildcard = 0, count, count + others) AS size",
        "wildcard",
        "scope",
        "explode(array_distinct(array(value, value | wildcard))) AS value",
    )
    return lookup_join(
        members, materialize_with_stats(subcells), ["scope", "value"]
    ).drop("scope")


def _verify_candidate_pairs(cells: DataFrame, max_distance: int) -> DataFrame:
    left = cells.selectExpr("cell", "fingerprint AS a", "value ^ wildcard AS wanted")
    right = cells.selectExpr("cell", "fingerprint AS b", "value AS wanted")
    pairs = left.join(right, ["cell", "wanted"])
    return pairs.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
