"""Classify products into categories using the words in their title and description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import unknown_if_empty, repair_misdecoded, words
from shelfline.learning.roles import TRAIN, role
from shelfline.operators.skew import lookup_join, with_group_aggregates
from shelfline.products.current import URL, get_current_products
from shelfline.schemas import UNKNOWN
from shelfline.workspace import materialize


def predict_categories(scraped: DataFrame) -> DataFrame:
    """Each current product with its ``role``, its ``category`` and a ``predicted_category``.

    Each of a product's words votes for the categories in which ``train`` products have it more
    often than chance would, by the logarithm of that ratio. The votes are a table that is joined
    to the words, so there can be any number of words and categories. A product for which no word
    votes gets the commonest category.
    """
    text = F.concat_ws(
        " ", repair_misdecoded("title"), repair_misdecoded("description")
    )
    products = materialize(
        get_current_products(scraped, "title", "category", "upc", "description").select(
            URL,
            role(unknown_if_empty("category") != UNKNOWN, "unlabelled"),
            "category",
            F.array_distinct(words(text)).alias("words"),
        )
    )
    train = products.filter(F.col("role") == TRAIN)
    category_sizes = materialize(
        train.groupBy("category").agg(F.count("*").alias("size"))
    )
    majority_expr = "min(struct(-size, category)).category"
    train_count, majority_category = category_sizes.selectExpr(
        "sum(size)", majority_expr
    ).first()
    product_words = products.select(URL, F.explode("words").alias("word"))
    top_categories = (
        lookup_join(
            product_words,
            _compute_word_weights(train, category_sizes, train_count or 1),
            ["word"],
        )
        .groupBy(URL, "category")
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy(URL)
        .agg(F.expr("min(struct(-votes, category)).category AS winner"))
    )
    predicted = F.coalesce("winner", F.lit(majority_category)).alias(
        "predicted_category"
    )
    return products.join(top_categories, URL, "left").select(
        URL, "role", "category", predicted
    )


def _compute_word_weights(
    train: DataFrame, category_sizes: DataFrame, train_count: int
) -> DataFrame:
    counts = train.select("category", F.explode("words").alias("word")).groupBy(
        "word", "category"
    )
    counts = with_group_aggregates(
        counts.count(), ["word"], F.sum("count").alias("uses")
    )
    expected_count = F.col("uses") * (F.col("size") / train_count)
    weight = F.log((F.col("count") + 1) / (expected_count + 1)).alias("vote")
    weights = lookup_join(counts, category_sizes, ["category"]).select(
        "word", "category", weight
    )
    return materialize(weights.filter("vote > 0"))
