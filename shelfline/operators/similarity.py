"""Text similarity join based on the Jaccard similarity of character trigrams.

MinHash LSH (Broder, 1997) hashes similar texts into the same buckets to avoid comparing all
pairs. Oversized buckets, such as those of texts with a long common prefix, are split by prefix
filtering (Chaudhuri et al., 2006), which preserves all qualifying pairs. Any that remain
oversized are salted. The bucket join uses ids instead of full texts, and every candidate pair
is then verified with the exact similarity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import trigrams
from shelfline.operators.skew import lookup_join, with_group_aggregates
from shelfline.workspace import materialize

HASHES_PER_BAND = 7
MISS_RATE_AT_THRESHOLD = 0.001
MAX_BUCKET_SIZE = 500
MEMBER_COLUMNS = ["id", "is_left", "size", "bits", "bucket"]

# Prevents floating-point error from excluding pairs that are exactly at the threshold.
TOLERANCE = 1e-9


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float, crowded: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the ``left`` and ``right`` text pairs whose ``similarity`` is at least ``threshold``.

    Each input must have a single string column. Texts shorter than three characters never
    match; otherwise, identical texts always do. The false negative rate is 0.1% at the threshold
    and much lower for more similar pairs. Buckets with more than ``crowded`` members are split.
    """
    signatures = compute_signatures(left, right, threshold)
    pairs = materialize(
        _find_candidate_pairs(assign_buckets(signatures, threshold, crowded), threshold)
    )
    candidates = (
        pairs.join(signatures.selectExpr("id AS left_id", "text AS left"), "left_id")
        .join(signatures.selectExpr("id AS right_id", "text AS right"), "right_id")
        .select("left", "right")
    )
    scored = candidates.withColumn(
        "similarity", jaccard(trigrams("left"), trigrams("right"))
    )
    # Filter inside an array to score each pair once; predicate pushdown would recompute the score.
    passing_scores = F.filter(
        F.array("similarity"), lambda similarity: similarity >= threshold
    )
    return scored.withColumn("similarity", F.explode(passing_scores))


def compute_signatures(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return each side's distinct texts with ``is_left``, an ``id`` and a MinHash ``signature``."""
    texts = left.withColumn("is_left", F.lit(True)).union(
        right.withColumn("is_left", F.lit(False))
    )
    texts = texts.toDF("text", "is_left").distinct().filter(F.length("text") >= 3)
    trigram_hashes = F.transform(trigrams("text"), lambda gram: F.xxhash64(gram))
    texts_with_ids = texts.withColumn("id", F.monotonically_increasing_id())
    return materialize(
        texts_with_ids.withColumn("signature", _signature(trigram_hashes, threshold))
    )


def assign_buckets(signatures: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Assign texts to LSH buckets, each capped at roughly ``crowded`` members per side."""
    members = signatures.selectExpr(
        "id",
        "is_left",
        "signature.size",
        "signature.bits",
        "explode(signature.buckets) bucket",
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("texts"), _has_both_sides()
    )
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("texts") > crowded).drop("texts")
    )
    if skewed_buckets.isEmpty():
        return members
    tagged = materialize(lookup_join(members, skewed_buckets, ["bucket"], "left"))
    rebucketed = materialize(
        _apply_prefix_filter(tagged.filter("has_both_sides"), signatures, threshold)
    )
    return (
        tagged.filter("has_both_sides IS NULL")
        .select(MEMBER_COLUMNS)
        .union(_salt_skewed_buckets(rebucketed, crowded))
    )


def _signature(trigram_hashes: Column, threshold: float) -> Column:
    """Compute a set's ``size``, 64-bit bitmap (``bits``) and LSH ``buckets``, one per band."""
    band_match_prob = min(threshold**HASHES_PER_BAND, 1 - MISS_RATE_AT_THRESHOLD)
    num_bands = math.ceil(
        math.log(MISS_RATE_AT_THRESHOLD) / math.log1p(-band_match_prob)
    )
    shape = (num_bands, HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    @F.arrow_udf("size int, bits long, buckets array<long>")
    def compute_minhash(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bitmaps = np.bitwise_or.reduceat(np.uint64(1) << (hashes % 64), starts).view(
            np.int64
        )
        band_hashes = [
            sum(np.minimum.reduceat(hashes * multiplier, starts) for multiplier in band)
            for band in multipliers
        ]
        buckets = pa.ListArray.from_arrays(
            np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands,
            np.column_stack(band_hashes).view(np.int64).ravel(),
        )
        columns = [hash_sets.value_lengths(), pa.array(bitmaps), buckets]
        return pa.StructArray.from_arrays(columns, ["size", "bits", "buckets"])

    return compute_minhash(trigram_hashes)


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct id pairs that share a bucket and pass the length and bitmap filters.

    The size difference and the Hamming distance between the bitmaps are both lower bounds on
    the number of trigrams in which two sets differ.
    """
    left_members = members.filter("is_left").selectExpr(
        "bucket", "id AS left_id", "size AS left_size", "bits AS left_bits"
    )
    right_members = members.filter("NOT is_left").selectExpr(
        "bucket", "id AS right_id", "size", "bits"
    )
    min_diff = F.expr("greatest(abs(left_size - size), bit_count(left_bits ^ bits))")
    allowed_diff = (F.col("left_size") + F.col("size")) * (
        (1 - threshold) / (1 + threshold) + TOLERANCE
    )
    # Prevent a broadcast join: Spark's size estimate ignores that each text is in many buckets.
    pairs = left_members.join(right_members.hint("merge"), "bucket").filter(
        min_diff <= allowed_diff
    )
    return pairs.select("left_id", "right_id").distinct()


def _apply_prefix_filter(
    members: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets into sub-buckets keyed by each text's least frequent trigrams.

    Similar texts differ in few trigrams, so their frequency-ordered prefixes must overlap.
    """
    texts = signatures.join(members.select("id").distinct(), "id", "left_semi")
    grams = texts.select("id", "is_left", F.explode(trigrams("text")).alias("gram"))
    gram_counts = with_group_aggregates(
        grams, ["gram"], F.count("*").alias("uses"), _has_both_sides()
    )
    prefix_length = F.count("*") - F.ceil(F.count("*") * (threshold - TOLERANCE)) + 1
    sorted_grams = F.sort_array(
        F.collect_list(F.struct("uses", "gram", "has_both_sides"))
    )
    prefix = F.filter(
        F.slice(sorted_grams, 1, prefix_length.cast("int")),
        lambda gram: gram["has_both_sides"],
    )
    with_prefixes = members.join(
        gram_counts.groupBy("id").agg(prefix["gram"].alias("rarest")), "id"
    )
    exploded = with_prefixes.withColumn("gram", F.explode("rarest"))
    return exploded.withColumn("bucket", F.xxhash64("bucket", "gram")).select(
        MEMBER_COLUMNS
    )


def _salt_skewed_buckets(members: DataFrame, crowded: int) -> DataFrame:
    """Salt both sides of each oversized bucket, creating one sub-bucket per pair of salts."""
    salt_counts = members.groupBy("bucket").agg(
        F.ceil(F.count_if("is_left") / crowded).alias("lefts"),
        F.ceil(F.count_if(~F.col("is_left")) / crowded).alias("rights"),
    )
    skewed_buckets = materialize(salt_counts.filter("greatest(lefts, rights) > 1"))
    tagged = lookup_join(members, skewed_buckets, ["bucket"], "left").fillna(
        1, ["lefts", "rights"]
    )
    salted = tagged.filter("lefts > 0 AND rights > 0").selectExpr(
        "*",
        "pmod(xxhash64(id), if(is_left, lefts, rights)) AS own",
        "explode(sequence(0L, if(is_left, rights, lefts) - 1)) AS other",
    )
    salted_bucket = F.expr(
        "if(is_left, xxhash64(bucket, own, other), xxhash64(bucket, other, own))"
    )
    return salted.withColumn("bucket", salted_bucket).select(MEMBER_COLUMNS)


def _has_both_sides() -> Column:
    return (F.min("is_left") != F.max("is_left")).alias("has_both_sides")
