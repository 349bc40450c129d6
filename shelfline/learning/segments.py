"""Product clustering by price, popularity and stock."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.shop import is_priced
from shelfline.products.current import URL, get_current_products
from shelfline.workspace import materialize

FEATURE_COLUMNS = ["log_price", "log_reviews", "log_stock"]

# K-means stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02
SEED = 7


def segment_products(scraped: DataFrame, segments: int = 8) -> DataFrame:
    """Return each current priced product with its three features and its k-means ``segment``.

    Features are log-transformed, then scaled to unit variance so that none dominates the distance.
    """
    current = get_current_products(
        scraped, "price_gbp", "availability_count", "num_reviews"
    )
    products = materialize(
        current.filter(is_priced()).select(
            URL,
            F.log("price_gbp").alias("log_price"),
            F.log1p(F.greatest("num_reviews", F.lit(0))).alias("log_reviews"),
            F.log1p(F.greatest("availability_count", F.lit(0))).alias("log_stock"),
        )
    )
    stddevs = products.select(
        [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            for name in FEATURE_COLUMNS
        ]
    ).first()
    scaled = [
        F.col(name) / stddev for name, stddev in zip(FEATURE_COLUMNS, stddevs) if stddev
    ]
    if not scaled:
        return products.withColumn("segment", F.lit(0))
    points = products.withColumn("features", array_to_vector(F.array(scaled)))
    model = KMeans(
        k=segments, tol=CONVERGENCE_TOLERANCE, seed=SEED, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")
