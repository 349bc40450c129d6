"""Approximate aggregations over all snapshots. Each scans its input once and shuffles sketches, not rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.shop import is_priced
from shelfline.functions.text import is_non_empty, unknown_if_empty
from shelfline.operators.skew import SKETCH_MERGE_TASKS, frequent_items
from shelfline.schemas import INGESTION_DATE
from shelfline.workspace import materialize

# Log2 of the sketch sizes. Standard errors are about 0.8% (HLL) and 0.55% (Theta).
HLL_BITS = 14
THETA_BITS = 15

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_ACCURACY = 1_000


def estimate_distinct_books(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ISBNs per publisher; a null publisher marks the grand total."""
    sketches_df = (
        raw_df.filter(is_non_empty("isbn"))
        .groupBy(unknown_if_empty("publisher").alias("publisher"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("isbn", HLL_BITS).alias("sketch"),
        )
    )
    return sketches_df.rollup("publisher").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_books"),
    )


def estimate_price_quantiles(scraped_df: DataFrame) -> DataFrame:
    """Estimate price quartiles and the 95th percentile per category, within 0.1% rank error."""
    quantiles = F.percentile_approx(
        "price_gbp", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        scraped_df.filter(is_priced())
        .groupBy(unknown_if_empty("category").alias("category"))
        .agg(
            F.count("*").alias("price_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_authors(raw_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find authors that appear in at least ``min_share`` of the rows and estimate their row counts.

    The threshold is set to 90% of ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    with_author_df = raw_df.filter(is_non_empty("book_author"))
    author_counts_df = frequent_items(
        with_author_df, F.col("book_author"), top=int(2 / threshold)
    )
    return author_counts_df.filter(F.col("count") >= F.col("total") * threshold).toDF(
        "author", "approx_rows", "total_rows"
    )


def estimate_snapshot_overlap(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Estimate per-snapshot and shared ISBN counts for each pair of export and database snapshots.

    Each snapshot is aggregated to one sketch before pairing, so the join cost depends on
    the number of days rather than the size of the catalog.
    """
    lookup_sketches_df = materialize(
        _build_daily_sketches(lookup_df).toDF("lookup_date", "lookup")
    )
    lookup_dates = lookup_sketches_df.agg(F.collect_list("lookup_date")).scalar()
    pairs_df = (
        _build_daily_sketches(raw_df)
        .toDF("books_date", "books")
        .withColumn("lookup_dates", lookup_dates)
        .withColumn("lookup_date", F.explode("lookup_dates"))
        .join(lookup_sketches_df, "lookup_date")
    )
    return pairs_df.select(
        "books_date",
        "lookup_date",
        F.theta_sketch_estimate("books").alias("approx_books"),
        F.theta_sketch_estimate("lookup").alias("approx_lookup"),
        F.theta_sketch_estimate(F.theta_intersection("books", "lookup")).alias(
            "approx_shared"
        ),
    )


def _build_daily_sketches(df: DataFrame) -> DataFrame:
    """Build one ISBN Theta sketch per day, merging in two stages because date cardinality is low."""
    partial_sketches_df = (
        df.filter(is_non_empty("isbn"))
        .groupBy(INGESTION_DATE, F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(F.theta_sketch_agg("isbn", THETA_BITS).alias("sketch"))
    )
    return partial_sketches_df.groupBy(INGESTION_DATE).agg(
        F.theta_union_agg("sketch", THETA_BITS)
    )
