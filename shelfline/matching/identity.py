"""Assign stable IDs to works and items using transitive matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.isbn import PLACEHOLDER_ISBN
from shelfline.functions.text import is_non_empty, match_key, null_if_empty
from shelfline.operators.components import connected_components, build_edges_by_key
from shelfline.operators.skew import with_group_aggregates
from shelfline.products.current import URL, filter_identified_products
from shelfline.quality.books import validate_isbns
from shelfline.schemas import INGESTION_DATE
from shelfline.workspace import materialize


def group_isbns_into_works(raw: DataFrame) -> DataFrame:
    """Cluster ISBNs into works, using the minimum ISBN in each cluster as ``work_id``.

    Two ISBNs match if they normalize to the same ISBN-13 or have ever shared a title and author.
    """
    books = materialize(
        raw.filter(is_non_empty("isbn") & (F.col("isbn") != PLACEHOLDER_ISBN))
        .select("isbn", "book_title", "book_author")
        .distinct()
    )
    isbns = materialize(validate_isbns(books))
    # The composite key is null if either part is. Parts never contain "/", so keys cannot collide.
    title, author = (
        null_if_empty(match_key(name)) for name in ("book_title", "book_author")
    )
    keys = books.select(
        "isbn", F.concat(title, F.lit("/"), author).alias("key")
    ).unionByName(isbns.select("isbn", F.col("isbn13").alias("key")))
    edges = build_edges_by_key(keys.filter(F.isnotnull("key")), "isbn", "key")
    clustered = _assign_component_ids(isbns.select("isbn"), "isbn", edges, "work_id")
    with_sizes = with_group_aggregates(
        clustered, ["work_id"], F.count("*").alias("work_size")
    )
    return with_sizes.select("isbn", "work_id", "work_size")


def items(scraped: DataFrame) -> DataFrame:
    """Cluster products that have ever shared a UPC, using the minimum URL as ``item_id``."""
    url_upc_pairs = (
        filter_identified_products(scraped)
        .fillna({"upc": ""})
        .groupBy(URL, "upc")
        .agg(F.min(INGESTION_DATE).alias(INGESTION_DATE))
    )
    with_owner = materialize(
        with_group_aggregates(url_upc_pairs, ["upc"], F.min(URL).alias("owner"))
    )
    edges = with_owner.filter(is_non_empty("upc")).select(URL, "owner").toDF("a", "b")
    # Count each UPC only at its owner (minimum URL), so summing per item gives a distinct count.
    products = with_owner.groupBy(URL).agg(
        F.count_if(is_non_empty("upc") & (F.col(URL) == F.col("owner"))).alias("codes"),
        F.min(INGESTION_DATE).alias(INGESTION_DATE),
    )
    totals = with_group_aggregates(
        _assign_component_ids(products, URL, edges, "item_id"),
        ["item_id"],
        F.count("*").alias("url_count"),
        F.sum("codes").alias("upc_count"),
        F.min(INGESTION_DATE).alias("first_seen"),
    )
    return totals.select(URL, "item_id", "url_count", "upc_count", "first_seen")


def _assign_component_ids(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    components = connected_components(edges).toDF(node_col, output_col)
    return nodes.join(components, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
