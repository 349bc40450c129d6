"""Match scraped products, which have no ISBN, to catalog books by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import is_non_empty, match_key
from shelfline.operators.similarity import find_similar_texts
from shelfline.operators.skew import salted_join
from shelfline.products.current import get_current_products
from shelfline.workspace import materialize


def match_exact_titles(scraped: DataFrame, export: DataFrame) -> DataFrame:
    """Match products to ISBNs by title, labelling each ``matched``, ``ambiguous`` or ``unmatched``."""
    return with_title_match(get_current_products(scraped, "title"), export)


def with_title_match(products: DataFrame, export: DataFrame) -> DataFrame:
    """Add the title match's ``candidate_count``, ``outcome`` and, for unique matches, ``isbn``.

    Books are aggregated to one row per title first, so common titles do not cause join fan-out.
    """
    titles = (
        export.filter(is_non_empty("isbn"))
        .select(match_key("book_title").alias("key"), "isbn")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("candidates"), F.min("isbn").alias("isbn"))
    )
    # Convert empty join keys to null so they never match.
    join_key = F.nullif(match_key("title"), F.lit(""))
    keyed_products = materialize(products.withColumn("key", join_key))
    candidate_count = F.zeroifnull("candidates")
    return salted_join(keyed_products, titles, ["key"], "left").select(
        *products.columns,
        candidate_count.alias("candidate_count"),
        F.when(candidate_count == 0, "unmatched")
        .when(candidate_count == 1, "matched")
        .otherwise("ambiguous")
        .alias("outcome"),
        F.when(candidate_count == 1, F.col("isbn")).alias("isbn"),
    )


def match_similar_titles(
    scraped: DataFrame, books: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return ``(web_key, book_key)`` pairs with trigram ``similarity`` of at least ``threshold``."""
    pairs = find_similar_texts(
        scraped.select("title").distinct().select(match_key("title")),
        books.select("book_title").distinct().select(match_key("book_title")),
        threshold,
    )
    return pairs.toDF("web_key", "book_key", "similarity")
