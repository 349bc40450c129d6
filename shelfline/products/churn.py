"""Product churn metrics for distinguishing incomplete scrapes from real catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.products.current import URL, filter_identified_products
from shelfline.schemas import INGESTION_DATE

# Maps each metric to the SQL predicate for counting a product at scrape number ``step``.
CHURN_METRICS = {
    "product_count": "present",
    "appeared": "present AND NOT was_present",
    "brand_new": "step = first",
    "vanished": "was_present AND NOT present",
    "gone": "step = last + 1",
    "missed": "NOT present AND step < last",
}


def churn_by_shop(products: DataFrame) -> DataFrame:
    """Compute :data:`CHURN_METRICS` for each shop on every scrape date since it first appeared.

    A product's shop is the parent path of its lexicographically smallest listing URL. A high
    ``missed`` count (products that are absent but reappear later) indicates an incomplete scrape.
    """
    scrape_dates = products.agg(F.sort_array(F.collect_set(INGESTION_DATE))).first()[0]
    date_array = F.lit(scrape_dates).cast("array<date>")
    listing_url = F.min(
        F.when(F.col("source_page").contains("/"), F.col("source_page"))
    )
    scrape_number = F.array_position(date_array, F.col(INGESTION_DATE)).cast("int")
    # Group products with identical histories so each history is exploded only once per shop.
    histories = (
        filter_identified_products(products)
        .groupBy(URL)
        .agg(
            F.regexp_extract(listing_url, "(?s).*/", 0).alias("shop"),
            F.sort_array(F.collect_set(scrape_number)).alias("seen"),
        )
        .groupBy("shop", "seen")
        .count()
    )
    return (
        histories.selectExpr("*", "array_min(seen) AS first", "array_max(seen) AS last")
        .selectExpr("*", f"explode(sequence(first, {len(scrape_dates)})) AS step")
        .withColumn("present", F.expr("array_contains(seen, step)"))
        .withColumn("was_present", F.expr("array_contains(seen, step - 1)"))
        .groupBy(
            "shop",
            F.get(date_array, F.col("step") - 1).alias(INGESTION_DATE),
            F.get(date_array, F.col("step") - 2).alias("previous_date"),
        )
        .agg(
            *(
                F.expr(f"sum(if({predicate}, count, 0)) AS {name}")
                for name, predicate in CHURN_METRICS.items()
            )
        )
    )
