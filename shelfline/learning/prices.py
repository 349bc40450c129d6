"""Price prediction from a product's category, type and rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.shop import is_priced
from shelfline.functions.text import unknown_if_empty
from shelfline.learning.roles import TRAIN, role
from shelfline.operators.skew import lookup_join
from shelfline.products.current import URL, get_current_products
from shelfline.workspace import materialize

FEATURE_COLUMNS = ["category", "product_type", "rating"]
NUM_PASSES = 2


def expected_prices(scraped: DataFrame) -> DataFrame:
    """Return each current product with its ``role``, ``price_gbp`` and ``expected_price_gbp``.

    The model has one multiplicative factor per feature value. Factors are fitted on the ``train``
    products by median polish of log prices: for each feature in turn, every value absorbs its
    median residual. Medians are robust to outliers such as prices missing a decimal point, and
    factors are stored in lookup tables, so features can have any cardinality.
    """
    products = materialize(
        get_current_products(scraped, "price_gbp", "upc", *FEATURE_COLUMNS).select(
            URL,
            role(is_priced(), "unpriced"),
            "price_gbp",
            *(unknown_if_empty(name).alias(name) for name in FEATURE_COLUMNS),
        )
    )
    is_train = F.col("role") == TRAIN
    log_price = F.log("price_gbp")
    global_aggs = (
        F.min(log_price),
        F.percentile_approx(log_price, 0.5),
        F.max(log_price),
    )
    log_min, log_median, log_max = products.filter(is_train).agg(*global_aggs).first()
    fitted = products.withColumn("fit", F.lit(log_median).cast("double"))
    for name in FEATURE_COLUMNS * NUM_PASSES:
        median_residual = F.percentile_approx(log_price - F.col("fit"), 0.5).alias(
            "effect"
        )
        effects = materialize(
            fitted.filter(is_train).groupBy(name).agg(median_residual)
        )
        updated_fit = F.col("fit") + F.zeroifnull("effect")
        fitted = lookup_join(fitted, effects, [name], "left").withColumn(
            "fit", updated_fit
        )
        fitted = fitted.drop("effect")
    clipped_fit = F.greatest(F.least("fit", F.lit(log_max)), F.lit(log_min))
    expected_price = F.exp(clipped_fit).alias("expected_price_gbp")
    return fitted.select(URL, "role", "price_gbp", expected_price)
