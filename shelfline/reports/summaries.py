"""Exact aggregate reports on curated books and current products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.shop import is_in_stock, is_priced, stars
from shelfline.functions.text import unknown_if_empty
from shelfline.operators.ranking import top_n_per_group
from shelfline.products.current import URL, get_current_products
from shelfline.schemas import UNKNOWN
from shelfline.workspace import materialize

UNKNOWN_DECADE = -1


def price_rollup(scraped_df: DataFrame) -> DataFrame:
    """Roll up current products' prices, ratings and stock value by category and product type."""
    price = F.when(is_priced(), F.col("price_gbp"))
    stock_count = F.col("availability_count")
    products_df = get_current_products(
        scraped_df,
        "category",
        "product_type",
        "price_gbp",
        "rating",
        "availability_count",
    ).select(
        unknown_if_empty("category").alias("category"),
        unknown_if_empty("product_type").alias("product_type"),
        price.alias("price"),
        stars("rating").alias("stars"),
        F.when(stock_count > 0, price * stock_count).alias("stock_value"),
    )
    rollup_df = products_df.rollup("category", "product_type").agg(
        F.count("*").alias("product_count"),
        F.min("price").alias("min_price_gbp"),
        F.avg("price").alias("mean_price_gbp"),
        F.max("price").alias("max_price_gbp"),
        F.avg("stars").alias("mean_rating"),
        F.zeroifnull(F.sum("stock_value")).alias("stock_value_gbp"),
    )
    level = (
        F.when(F.isnull("category"), "total")
        .when(F.isnull("product_type"), "category")
        .otherwise("type")
    )
    return rollup_df.select(level.alias("level"), "*")


def origin_cube(books_df: DataFrame) -> DataFrame:
    """Count books, distinct authors and distinct publishers in a country/language/decade cube.

    Two distinct counts in one cube would expand each book into 24 rows. To avoid that, books
    are pre-aggregated to one row per group and name before the grouping sets are expanded.
    """
    dimensions = ["publisher_country", "language", "decade"]
    unpivoted_df = books_df.selectExpr(
        "publisher_country",
        "language",
        f"coalesce(year - year % 10, {UNKNOWN_DECADE}) AS decade",
        "stack(2, true, author, false, publisher) AS (is_author, name)",
    )
    preaggregated_df = unpivoted_df.groupBy(*dimensions, "is_author", "name").count()
    subsets = [
        [name for index, name in enumerate(dimensions) if mask >> index & 1]
        for mask in range(2 ** len(dimensions))
    ]
    name_counts_df = preaggregated_df.groupingSets(
        [[*subset, "is_author", "name"] for subset in subsets],
        *dimensions,
        "is_author",
        "name",
    ).agg(F.sum("count").alias("books"))
    return name_counts_df.groupBy(*dimensions).agg(
        F.expr("sum(books) FILTER (WHERE is_author) AS book_count"),
        F.expr("count(name) FILTER (WHERE is_author) AS author_count"),
        F.expr("count(name) FILTER (WHERE NOT is_author) AS publisher_count"),
    )


def largest_publishers(books_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's ``top_n`` known publishers by book count, with their share of books."""
    country_col = "publisher_country"
    publishers_df = materialize(
        books_df.filter(F.col("publisher") != UNKNOWN)
        .groupBy(country_col, "publisher")
        .agg(
            F.count("*").alias("book_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    top_df = top_n_per_group(
        publishers_df, [country_col], [F.desc("book_count"), "publisher"], top_n
    )
    totals_df = publishers_df.groupBy(country_col).agg(
        F.sum("book_count").alias("total")
    )
    share = (F.col("book_count") / F.col("total")).alias("share")
    return top_df.join(totals_df, country_col).select(
        country_col,
        "position",
        "publisher",
        "book_count",
        share,
        "first_year",
        "last_year",
    )


def best_rated_products(scraped_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` in-stock products per category, ranked by stars, then review count."""
    products_df = (
        get_current_products(
            scraped_df,
            "title",
            "price_gbp",
            "rating",
            "availability",
            "category",
            "num_reviews",
        )
        .withColumns(
            {"category": unknown_if_empty("category"), "stars": stars("rating")}
        )
        .filter(is_in_stock() & F.isnotnull("stars"))
    )
    order_by = [F.desc("stars"), F.desc_nulls_last("num_reviews"), URL]
    return top_n_per_group(products_df, ["category"], order_by, top_n).select(
        "category", "position", URL, "title", "stars", "num_reviews", "price_gbp"
    )
