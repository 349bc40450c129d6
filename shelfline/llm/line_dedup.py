"""Corpus-wide removal of exact and near-duplicate lines with MinHash LSH.

Lines that share a MinHash band form a bucket. Each line is first compared with its bucket's pivot,
which resolves a cluster of close duplicates in linear time. Lines still outside their bucket's
largest connected component are then compared with the whole bucket, in tiles of bounded size.
All comparisons use exact Jaccard similarity, and union-find merges the links into components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import (
    WORD_PATTERN,
    Batches,
    document_key,
    with_document_key,
    release_memory,
    iter_batch_slices,
    with_fields,
)
from shelfline.llm.line_shingles import LineMatchConfig
from shelfline.llm.union_find import (
    LINK_SCHEMA,
    union_find,
    local_union_find,
    with_component_min,
    with_roots,
)
from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

BUCKET_MEMBER_SCHEMA = "band long, line long"
BYTES_PER_CHUNK = 2**18

# Approximate number of lines per tile side; a long line counts once per ``LINE_CHARS`` characters.
TILE_LINES = 512
LINE_CHARS = 1024


def dedup_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first of each component of similar lines.

    Adds or overwrites ``n_lines`` and ``n_removed``. Lines are split on ``\\n`` and compared in
    full, without normalization. Occurrences are ordered by ``doc_id`` (nulls last), then by line
    number; a text hash breaks ties between documents with the same id. Lines with no words are
    never removed. All rows are preserved, even if their text becomes empty, and a null text stays
    null with zero lines. Rows with the same id and text are treated as one document and get the
    same result.
    """
    lines = _explode_lines(docs)
    members = materialize_with_stats(_find_shared_buckets(lines, matching))

    # From here on, carry text only for candidate lines (those that share a bucket).
    candidates = materialize_with_stats(
        members.selectExpr("line", "true AS wanted").distinct()
    )
    flagged = lookup_join(lines, candidates, ["line"], "left")
    occurrences = flagged.selectExpr("place", "line", "if(wanted, text, NULL) AS text")
    occurrences = materialize_with_stats(occurrences)
    texts = materialize_with_stats(
        occurrences.select("line", "text").dropna().distinct()
    )

    # Materialize between verification and union-find to use one Python worker per core, not two.
    forest = union_find(
        materialize_with_stats(_link_to_pivots(members, texts, matching))
    )
    extra_links = materialize_with_stats(
        _link_remaining_components(members, texts, forest, matching, tile_lines)
    )
    if not extra_links.isEmpty():
        forest = union_find(forest.union(extra_links))

    with_first = with_component_min(occurrences.drop("text"), "line", "place", forest)
    duplicates = with_first.filter("place != first").select("place.*")
    lines_to_remove = duplicates.groupBy("doc").agg(
        F.collect_set("line_no").alias("removed")
    )
    return _remove_lines(docs, materialize_with_stats(lines_to_remove))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the position (``place``), 64-bit hash (``line``) and ``text`` of lines with words."""
    lines = docs.select(document_key(), "text").select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    with_words = lines.filter(F.col("text").rlike(WORD_PATTERN))
    return with_words.selectExpr(
        "struct(doc, line_no) AS place", "xxhash64(text) AS line", "text"
    )


def _find_shared_buckets(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return ``band`` and ``line`` for each member of a bucket with at least two distinct lines."""
    entries = lines.select("line", "text").mapInArrow(
        partial(_emit_band_entries, matching), BUCKET_MEMBER_SCHEMA
    )
    salt = F.expr("line * (band & 1)")
    sorted_entries = entries.repartition("band", salt).sortWithinPartitions("band")
    return sorted_entries.mapInArrow(
        _drop_singleton_buckets, BUCKET_MEMBER_SCHEMA
    ).distinct()


def _emit_band_entries(matching: LineMatchConfig, batches: Batches) -> Batches:
    """Emit an entry per line and band, with at most one unsalted entry per bucket and batch.

    Lines that collide within a batch are known candidates and need not be co-located. The lowest
    bit of their band key is set, which salts them across all partitions. One representative is
    also emitted unsalted, so it can collide with lines from other batches.
    """
    for batch in batches:
        line_keys, first_indices = np.unique(
            batch["line"].to_numpy(), return_index=True
        )
        texts = batch["text"].take(first_indices)
        chunks = (
            texts[chunk].to_pylist()
            for chunk in iter_batch_slices(texts, BYTES_PER_CHUNK)
        )
        bands = (
            np.concatenate([matching.band_keys(chunk) for chunk in chunks]).ravel() & ~1
        )
        order = np.argsort(bands)
        bands = bands[order]
        lines = line_keys[order // matching.bands]
        matches_prev = np.concatenate([[False], bands[1:] == bands[:-1]])
        has_collision = matches_prev | np.roll(matches_prev, -1)
        yield pa.record_batch(
            {"band": bands[~matches_prev], "line": lines[~matches_prev]}
        )
        yield pa.record_batch(
            {"band": bands[has_collision] | 1, "line": lines[has_collision]}
        )
    release_memory()


def _drop_singleton_buckets(batches: Batches) -> Batches:
    """Keep entries that are flagged as collisions or share a band with a different line.

    The input must be sorted by band.
    """
    bands = lines = np.empty(0, np.int64)
    for batch in batches:
        bands = np.concatenate([bands[-1:], batch["band"].to_numpy()])
        lines = np.concatenate([lines[-1:], batch["line"].to_numpy()])
        matches_prev = np.concatenate(
            [[False], (bands[1:] == bands[:-1]) & (lines[1:] != lines[:-1])]
        )
        has_collision = matches_prev | np.roll(matches_prev, -1) | (bands & 1 == 1)
        yield pa.record_batch(
            {"band": bands[has_collision] >> 1, "line": lines[has_collision]}
        )


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return verified links from each line to the pivot (minimum line hash) of its buckets."""
    pivots = materialize_with_stats(
        members.groupBy("band").agg(F.min("line").alias("pivot"))
    )
    pairs = (
        lookup_join(members, pivots, ["band"])
        .filter("line != pivot")
        .select("line", "pivot")
    )
    pairs = materialize_with_stats(pairs.distinct())
    with_pivot = lookup_join(pairs, texts.toDF("pivot", "other"), ["pivot"])

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], BYTES_PER_CHUNK):
                rows = batch[chunk]
                is_match = matching.alike_in_pairs(
                    rows["text"].to_pylist(), rows["other"].to_pylist()
                )
                yield pa.record_batch(
                    {"node": rows["line"], "parent": rows["pivot"]}
                ).filter(is_match)

    return with_pivot.join(texts, "line").mapInArrow(verify_pairs, LINK_SCHEMA)


def _link_remaining_components(
    members: DataFrame,
    texts: DataFrame,
    forest: DataFrame,
    matching: LineMatchConfig,
    tile_lines: int,
) -> DataFrame:
    """Return links between components of ``forest`` that still have duplicates in a shared bucket.

    Lines outside their bucket's largest component are the probes. Each tile compares one shard of
    the probes with one shard of the bucket, and emits a spanning forest instead of all pairs.
    """
    line_costs = texts.selectExpr("line", f"ceil(length(text) / {LINE_CHARS}) AS load")
    labelled = materialize_with_stats(
        members.join(with_roots(line_costs, "line", forest), "line")
    )
    components = labelled.groupBy("band", "root").agg(
        F.sum("load").alias("load"), F.count("*").alias("n")
    )
    buckets = components.groupBy("band").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / tile_lines).alias("stray_shares"),
        F.ceil(F.sum("load") / tile_lines).alias("shares"),
        F.sum("n").alias("n"),
    )
    # Skip two-line buckets: the pivot comparison already covered their only pair.
    unresolved = materialize_with_stats(
        buckets.filter("stray_shares > 0 AND n > 2").drop("n")
    )
    candidates = lookup_join(labelled, unresolved, ["band"]).join(texts, "line")
    tiles = candidates.selectExpr(
        "band",
        "root",
        "text",
        """inline(concat(
            transform(sequence(0L, stray_shares - 1),
                      i -> named_struct('i', i, 'j', pmod(line, shares), 'probe', false)),
            transform(if(root = largest, array(), sequence(0L, shares - 1)),
                      j -> named_struct('i', pmod(line, stray_shares), 'j', j, 'probe', true))
        ))""",
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        roots, lines, is_probe = (
            tile[name].to_numpy() for name in ("root", "text", "probe")
        )
        if is_probe.all() or not is_probe.any():
            return local_union_find(roots[:0], roots[:0])
        probe_idx, target_idx = matching.alike_across(
            list(lines[is_probe]), list(lines[~is_probe])
        ).nonzero()
        return local_union_find(
            roots[is_probe][probe_idx], roots[~is_probe][target_idx]
        )

    return tiles.groupBy("band", "i", "j").applyInArrow(
        build_spanning_forest, LINK_SCHEMA
    )


def _remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    joined = lookup_join(with_document_key(docs), lines_to_remove, ["doc"], "left")
    # Bind the split in a lambda so it runs once, even if a later filter makes Spark inline this.
    rewritten = F.expr(r"""struct(
            if(removed IS NULL, row.text, transform(
                array(split(row.text, '\n')),
                lines -> array_join(transform(array_except(sequence(0, size(lines) - 1), removed),
                                              kept -> lines[kept]), '\n')
            )[0]) AS text,
            bigint(if(row.text != '', size(split(row.text, '\n')), 0)) AS n_lines,
            bigint(coalesce(array_size(removed), 0)) AS n_removed
        )""")
    return with_fields(joined, rewritten, F.col("row"))
