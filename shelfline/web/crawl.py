"""Link graph analysis of stored pages: crawl coverage, reachability and fetch priority."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.urls import host_of, is_http_url, resolve_url
from shelfline.operators.distances import shortest_distances
from shelfline.operators.pagerank import page_rank
from shelfline.operators.skew import salted_join
from shelfline.operators.walks import find_terminal_nodes
from shelfline.web.pages import (
    HTTP_OK,
    explode_cards,
    extract_link_targets,
    parse_pages,
    filter_successful,
    typed_cards,
)
from shelfline.web.scrape import listing_urls, page_limit
from shelfline.workspace import materialize


def coverage_by_host(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Count, per host, the stored product pages that the configured listings link to or miss."""
    parsed = parse_pages(pages.select("url", "status", "html"), "cards", "attributes")
    parsed = materialize(
        parsed.selectExpr(
            "url", "status", "cards", "size(attributes.by_name) > 0 AS is_product"
        )
    )
    # Force a sort-merge join: Spark underestimates the URLs from the size of `sites` and would
    # broadcast them regardless of their actual size.
    configured_urls = listing_urls(sites).select("url").distinct().hint("merge")
    listings = parsed.filter("size(cards) > 0").join(
        configured_urls, "url", "left_semi"
    )
    cards = explode_cards(listings, typed_cards()).filter("valid")
    listed_urls = cards.selectExpr("detail_url AS url", "true AS listed")
    return (
        parsed.join(listed_urls.distinct(), "url", "left")
        .groupBy(host_of("url").alias("host"))
        .agg(
            F.count("*").alias("stored_pages"),
            F.count_if(F.col("status") != HTTP_OK).alias("failed_pages"),
            F.count_if("is_product").alias("product_pages"),
            F.count_if(F.col("is_product") & F.col("listed")).alias("listed_pages"),
        )
        .withColumn("missed_pages", F.col("product_pages") - F.col("listed_pages"))
    )


def find_broken_links(pages: DataFrame) -> DataFrame:
    """Return each broken HTTP(S) link target, its number of linking pages and the first by URL.

    ``status`` is that of the failed page, or null if the URL is not stored at all.
    """
    link_targets = (
        extract_link_targets(pages)
        .groupBy(F.col("target").alias("target_url"))
        .agg(
            F.count("*").alias("linking_pages"),
            F.min("url").alias("first_linking_page"),
        )
    )
    statuses = pages.select(F.col("url").alias("target_url"), "status")
    is_broken = is_http_url(F.col("target_url")) & ~F.col("status").eqNullSafe(HTTP_OK)
    return link_targets.join(statuses, "target_url", "left").filter(is_broken)


def compute_link_depths(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the minimum link depth of every URL reachable from the sites' base URLs.

    A null ``status`` marks a URL that has not been fetched yet.
    """
    edges = (
        extract_link_targets(pages).toDF("node", "to").filter(is_http_url(F.col("to")))
    )
    depths = shortest_distances(edges, sites.select(F.col("base_url").alias("node")))
    return depths.toDF("url", "depth").join(
        pages.select("url", "status"), "url", "left"
    )


def compute_catalog_lengths(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Follow each site's pagination to the end and compare the page count with its page limit.

    ``ending`` is ``last_page``, ``loop``, ``missing`` or ``http_error``.
    """
    next_links = parse_pages(
        filter_successful(pages).select("url", "status", "html"), "next_href"
    )
    edges = next_links.filter(F.isnotnull("next_href")).select(
        F.col("url").alias("node"),
        F.coalesce(resolve_url(F.col("url"), F.col("next_href")), "next_href").alias(
            "to"
        ),
    )
    terminal_nodes = find_terminal_nodes(edges).withColumnRenamed("node", "base_url")
    # `stop` is the first URL without a next-page link, or null if the pagination has a cycle.
    sites_with_stop = materialize(
        salted_join(sites, terminal_nodes, ["base_url"], "left").withColumn(
            "stop", F.nvl2("visited", "beyond", "base_url")
        )
    )
    statuses = pages.select(F.col("url").alias("stop"), "status")
    on_last_page = F.col("status").eqNullSafe(HTTP_OK)
    page_count = (F.zeroifnull("visited") + on_last_page.cast("int")).cast("int")
    return salted_join(sites_with_stop, statuses, ["stop"], "left").select(
        "site_id",
        page_count.alias("page_count"),
        F.when(on_last_page, F.col("stop")).otherwise(F.col("last")).alias("last_url"),
        F.when(F.isnull("stop"), "loop")
        .when(F.isnull("status"), "missing")
        .when(on_last_page, "last_page")
        .otherwise("http_error")
        .alias("ending"),
        F.greatest(page_count - page_limit(), F.lit(0)).alias("pages_beyond_limit"),
    )


def rank_pages(pages: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each stored page's PageRank ``score`` and its distinct in- and out-link counts."""
    ids = materialize(pages.select("url", F.monotonically_increasing_id().alias("id")))
    links = materialize(extract_link_targets(pages).filter("url != target"))
    edges = salted_join(links, ids.toDF("target", "target_id"), ["target"])
    # collect_set is safe here: a page's number of targets is bounded by its size.
    targets = edges.groupBy("url").agg(F.collect_set("target_id").alias("targets"))
    nodes = materialize(
        ids.join(targets, "url", "left").withColumn(
            "targets", F.coalesce("targets", F.array())
        )
    )
    in_links = nodes.select(F.explode("targets").alias("id")).groupBy("id").count()
    return (
        nodes.select("id", "url", F.size("targets").cast("long").alias("out_links"))
        .join(page_rank(nodes, iterations), "id")
        .join(in_links, "id", "left")
        .select("url", F.zeroifnull("count").alias("in_links"), "out_links", "score")
    )
