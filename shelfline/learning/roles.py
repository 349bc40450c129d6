"""Train/holdout split of products for model fitting and evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
HOLDOUT = "holdout"


def role(has_label: Column, unlabelled_role: str) -> Column:
    """Assign labelled products to ``train`` or ``holdout``, and the rest to ``unlabelled_role``.

    About 3 in 16 are held out. The split is by UPC, so an item sold in two shops never appears
    in both sets.
    """
    split = F.when(F.col("upc").rlike(r"\A[012]"), HOLDOUT).otherwise(TRAIN)
    return F.when(has_label, split).otherwise(unlabelled_role).alias("role")
