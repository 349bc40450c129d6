"""Benchmark contamination detection using sliding-window SimHash and only built-in functions.

1. Weight each word shingle inversely to the number of items containing it, or zero if none does.
2. Compute a weighted SimHash for every document window that has the length of some item.
3. Use a multi-index of Hamming blocks to find every item whose fingerprint is within the radius
   (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
4. Verify each candidate by its exact weighted shingle overlap.

Two optimizations leave the results unchanged: windows with too little weight to pass step 4 for
any item of their size are pruned, and passages shared by many documents are searched only once.

Items shorter than one shingle are matched against document n-grams of the same length.
"""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.bits import ALL_BITS, split_bitmask, cut
from shelfline.llm.documents import (
    document_key,
    extract_doc_id,
    with_document_key,
    with_fields,
)
from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Weight of a shingle that is unique to one item. Integer weights keep all sums exact.
FULL_WEIGHT = 1024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for detecting benchmark leaks.

    A window leaks an item if it contains at least ``threshold`` of the item's shingle weight and
    is within Hamming distance ``radius`` of it. A verbatim copy is always within the radius; a
    window at exactly 0.8 is 9.4 bits away on average, and within 17 in over 99% of cases.

    Items longer than ``part_words`` words are split into equal parts, and leak if any part does.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    part_words: int = 256


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each leaking ``doc_id`` and ``item_id`` pair, with metrics for its best window.

    The metrics are ``similarity``, Hamming ``distance`` and the 0-based ``first_word`` offset;
    ties go to the earliest window. Matching covers the full text and ignores case and
    non-alphanumeric characters. Items shorter than one shingle match wherever their words appear
    consecutively. Null texts and texts without words never match. Duplicate rows count once, and
    other columns are ignored.
    """
    leaks = _find_leaks_by_doc_key(docs, benchmark, config).withColumn(
        "doc_id", extract_doc_id("doc")
    )
    return leaks.select("doc_id", "item_id", "similarity", "distance", "first_word")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Annotate every row of ``docs`` with a ``find_leaks`` summary, overwriting same-named columns.

    Adds ``contaminated``, the leaked item count ``n_items``, and the ``item_id`` and ``similarity``
    of the closest item (null and 0 for a clean document). Ties go to the smallest id.
    """
    leaks = _find_leaks_by_doc_key(docs, benchmark, config)
    summary = leaks.groupBy("doc").agg(
        F.count("*").alias("n"),
        F.expr("min(struct(-similarity, item_id)).item_id AS item_id"),
        F.max("similarity").alias("best"),
    )
    flags = F.expr(
        "struct(n IS NOT NULL AS contaminated, coalesce(n, 0) AS n_items, item_id,"
        " coalesce(best, 0) AS similarity)"
    )
    joined = lookup_join(
        with_document_key(docs), materialize_with_stats(summary), ["doc"], "left"
    )
    return with_fields(joined, flags, F.col("row"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents reported by ``find_leaks``, preserving all other rows including duplicates."""
    contaminated = materialize_with_stats(
        _find_leaks_by_doc_key(docs, benchmark, config).select("doc").distinct()
    )
    return lookup_join(
        with_document_key(docs), contaminated, ["doc"], "left_anti"
    ).select("row.*")


def join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` is within the radius, adding ``distance``.

    Items are indexed under every value within ``radius // len(blocks)`` bits of each of their
    blocks, with enough blocks to keep this at most two. A true match has at least one block that
    close, so there are no false negatives; it is returned once per such block.
    """
    blocks = cut(ALL_BITS, max(4, radius // 3 + 1))
    probes = [
        f"struct({block}L AS block, {sum(flipped_bits)}L AS flipped)"
        for block in blocks
        for num_flips in range(radius // len(blocks) + 1)
        for flipped_bits in combinations(split_bitmask(block), num_flips)
    ]
    index = (
        items.selectExpr("*", f"inline(array({', '.join(probes)}))")
        .withColumn(
            "bucket", F.expr("xxhash64(size, block, (fingerprint & block) ^ flipped)")
        )
        .withColumnRenamed("fingerprint", "indexed")
        .drop("block", "flipped")
    )
    buckets = (
        F.expr(f"xxhash64(size, {block}L, fingerprint & {block}L)") for block in blocks
    )
    bucketed_windows = windows.withColumn("bucket", F.explode(F.array(*buckets))).drop(
        "size"
    )
    candidates = lookup_join(
        bucketed_windows, materialize_with_stats(index), ["bucket"]
    )
    with_distance = candidates.withColumn(
        "distance", F.expr("bit_count(fingerprint ^ indexed)")
    )
    return with_distance.filter(F.col("distance") <= radius).drop("bucket", "indexed")


def _find_leaks_by_doc_key(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    item_parts = _tokenize_benchmark(benchmark, config)
    item_shingles, weights = _compute_shingle_weights(
        item_parts.drop("item_id").distinct(), config
    )
    items = item_shingles.groupBy("item").agg(
        F.sum("n").alias("size"),
        F.expr("sum(n * weight) AS total"),
        _simhash("sum(n * {vote})"),
    )
    items = materialize_with_stats(items)
    max_size, min_weight = items.selectExpr(
        "ifnull(max(size), 1)", "ifnull(min(total), 1)"
    ).first()

    doc_shingles = _explode_shingles(
        docs.select(document_key(), _tokenize_text()), "doc", config
    )
    weighted_shingles = lookup_join(doc_shingles, weights, ["shingle"]).distinct()
    passages = materialize_with_stats(
        _build_passages(weighted_shingles, max_size, min_weight, config)
    )
    distinct_passages = passages.select("passage", "shingles").distinct()
    passage_shingles = materialize_with_stats(
        distinct_passages.selectExpr("passage", "inline(shingles)")
    )

    neighbours = join_within_radius(
        _fingerprint_windows(passage_shingles, items, max_size, config),
        items,
        config.radius,
    )
    candidates = neighbours.drop("fingerprint").distinct()
    matches = materialize_with_stats(
        _verify_candidates(candidates, passage_shingles, item_shingles, config)
    )
    doc_matches = lookup_join(
        passages.select("doc", "at", "passage"), matches, ["passage"]
    )
    short_item_matches = _match_short_items(docs, item_parts, config)
    doc_matches = reduce(
        DataFrame.unionByName, short_item_matches, doc_matches.drop("passage")
    )
    leaks = lookup_join(
        doc_matches, item_parts.select("item", "item_id").distinct(), ["item"]
    )
    best_window = F.expr("max(struct(similarity, -at AS back, distance)) AS best")
    best_matches = leaks.groupBy("doc", "item_id").agg(best_window)
    return best_matches.selectExpr(
        "doc", "item_id", "best.*", "-best.back AS first_word"
    )


def _match_short_items(
    docs: DataFrame, item_parts: DataFrame, config: LeakSearchConfig
) -> list[DataFrame]:
    """Find exact matches of items shorter than a shingle, returning one DataFrame per item length.

    Each such item is a single shingle, so partial matches are impossible.
    """
    with_length = item_parts.select("item", "words", F.size("words").alias("length"))
    short_items = with_length.filter(
        F.col("length").between(1, config.shingle_words - 1)
    )

    def find_exact_matches(length: int) -> DataFrame:
        length_config = replace(config, shingle_words=length)
        items = _explode_shingles(
            short_items.filter(F.col("length") == length), "item", length_config
        )
        ngrams = _explode_shingles(
            docs.select(document_key(), _tokenize_text()), "doc", length_config
        )
        matches = lookup_join(
            ngrams, materialize_with_stats(items.drop("at").distinct()), ["shingle"]
        )
        return matches.selectExpr(
            "doc", "at", "item", "0 AS distance", "1D AS similarity"
        )

    return [
        find_exact_matches(row.length)
        for row in short_items.select("length").distinct().collect()
    ]


def _tokenize_benchmark(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Tokenize each item and split its ``words`` into parts. Identical parts share key ``item``."""
    num_parts = f"greatest(ceil(size(words) / {config.part_words}), 1)"
    start, end = (
        f"int({part} * size(words) div {num_parts})" for part in ("part", "(part + 1)")
    )
    slice_lambda = f"part -> slice(words, {start} + 1, {end} - {start})"
    parts = F.expr(
        f"explode(transform(sequence(0L, {num_parts} - 1), {slice_lambda})) AS words"
    )
    tokenized = benchmark.select("item_id", _tokenize_text())
    return tokenized.select("item_id", parts).withColumn("item", F.xxhash64("words"))


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0).alias("words")


def _explode_shingles(
    tokenized: DataFrame, key: str, config: LeakSearchConfig
) -> DataFrame:
    """Emit a hashed ``shingle`` per word offset ``at``. Texts shorter than a shingle yield one."""
    num_shingles = F.greatest(F.size("words") - config.shingle_words + 1, F.lit(1))
    shifted = [
        F.slice("words", offset + 1, num_shingles)
        for offset in range(config.shingle_words)
    ]
    exploded = tokenized.select(
        key, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run")
    )
    return exploded.select(key, "at", F.xxhash64("run").alias("shingle"))


def _compute_shingle_weights(
    items: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each item's shingles with count ``n`` and ``weight``, and the weight lookup table."""
    counts = _explode_shingles(items, "item", config).groupBy("item", "shingle")
    counts = materialize_with_stats(counts.agg(F.count("*").alias("n")))
    weights = counts.groupBy("shingle").agg(
        F.ceil(FULL_WEIGHT / F.count("*")).alias("weight")
    )
    weights = materialize_with_stats(weights)
    return lookup_join(counts, weights, ["shingle"]), weights


def _simhash(sum_template: str) -> Column:
    """Compute a weighted SimHash ``fingerprint``; ``sum_template`` is SQL that sums ``{vote}``."""
    votes = (
        sum_template.format(vote=f"weight * (2 * getbit(shingle, {bit}) - 1)")
        for bit in range(64)
    )
    bits = (f"shiftleft(bigint({vote} > 0), {bit})" for bit, vote in enumerate(votes))
    return F.expr(" | ".join(bits)).alias("fingerprint")


def _build_passages(
    weighted_shingles: DataFrame,
    max_size: int,
    min_weight: int,
    config: LeakSearchConfig,
) -> DataFrame:
    """Collect the shingles in the ``max_size`` window starting at each weighted shingle.

    A window starting at a zero-weight shingle never scores higher than the next one. ``passage``
    hashes the ``shingles`` and their relative offsets, so repeated passages share the same key.
    """
    lookahead = Window.partitionBy("doc").orderBy("at").rangeBetween(0, max_size - 1)
    windows = weighted_shingles.select(
        "doc",
        "at",
        F.sum("weight").over(lookahead).alias("held"),
        F.collect_list(F.struct("at", "shingle", "weight"))
        .over(lookahead)
        .alias("ahead"),
    )
    eligible = windows.filter(F.col("held") / min_weight >= config.threshold)
    relative_shingle = (
        "struct(s.at - at AS skip, s.shingle AS shingle, s.weight AS weight)"
    )
    passages = eligible.selectExpr(
        "doc", "at", f"transform(ahead, s -> {relative_shingle}) AS shingles"
    )
    return passages.withColumn("passage", F.xxhash64("shingles"))


def _fingerprint_windows(
    passage_shingles: DataFrame,
    items: DataFrame,
    max_size: int,
    config: LeakSearchConfig,
) -> DataFrame:
    """Compute the ``fingerprint`` of each passage's first ``size`` shingles, for each item size."""
    window_spec = "PARTITION BY passage ORDER BY skip"
    cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    prefixes = passage_shingles.select(
        "passage",
        "skip",
        F.expr(f"lead(skip, 1, {max_size}) OVER ({window_spec}) AS next_skip"),
        F.expr(f"sum(weight) {cumulative} AS held"),
        _simhash(f"sum({{vote}}) {cumulative}"),
    )
    prefixes = materialize_with_stats(prefixes)
    windows = prefixes.selectExpr(
        "*", "explode(sequence(skip + 1L, next_skip)) AS size"
    )
    min_weights = items.groupBy("size").agg(F.min("total").alias("lightest"))
    is_eligible = F.col("held") / F.col("lightest") >= config.threshold
    return (
        lookup_join(windows, min_weights, ["size"])
        .filter(is_eligible)
        .select("passage", "size", "fingerprint")
    )


def _verify_candidates(
    candidates: DataFrame,
    passage_shingles: DataFrame,
    item_shingles: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    """Keep candidates whose exact weighted overlap meets the threshold, added as ``similarity``."""
    pair_columns = ["passage", "item", "distance", "total"]
    window_shingles = candidates.join(
        passage_shingles.drop("weight"), "passage"
    ).filter("skip < size")
    counts = materialize_with_stats(
        window_shingles.groupBy(*pair_columns, "shingle").agg(
            F.count("*").alias("seen")
        )
    )
    overlap = lookup_join(counts, item_shingles, ["item", "shingle"]).groupBy(
        *pair_columns
    )
    scored = overlap.agg(F.expr("sum(weight * least(seen, n)) / total AS similarity"))
    return scored.filter(F.col("similarity") >= config.threshold).drop("total")
