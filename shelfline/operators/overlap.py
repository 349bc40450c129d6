"""Fixed-width bitmap signatures that give an upper bound on set intersection size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_set_bitmap(
    df: DataFrame, prefix: str, values: Column, num_words: int
) -> DataFrame:
    """Hash an array of distinct ``values`` into ``num_words`` 64-bit columns, one bit per value.

    Also adds ``{prefix}_size`` (value count) and ``{prefix}_hidden`` (hash collision count).
    """
    positions = F.transform(values, lambda value: F.pmod(F.hash(value), 64 * num_words))
    one = F.expr("1L")

    def build_word(index: int) -> Column:
        word_positions = F.filter("_places", lambda pos: F.shiftright(pos, 6) == index)
        masks = F.transform(
            word_positions, lambda pos: F.call_function("shiftleft", one, pos % 64)
        )
        return F.aggregate(masks, F.expr("0L"), lambda acc, mask: acc.bitwiseOR(mask))

    columns = {
        f"{prefix}_size": F.size("_places"),
        f"{prefix}_hidden": F.size("_places") - F.size(F.array_distinct("_places")),
        **{f"{prefix}_{index}": build_word(index) for index in range(num_words)},
    }
    return df.withColumn("_places", positions).withColumns(columns).drop("_places")


def overlap_upper_bound(left_prefix: str, right_prefix: str, num_words: int) -> Column:
    """Return an upper bound on the overlap of two sets encoded by :func:`with_set_bitmap`."""
    shared_bits = " + ".join(
        f"bit_count({left_prefix}_{i} & {right_prefix}_{i})" for i in range(num_words)
    )
    return F.expr(f"{shared_bits} + least({left_prefix}_hidden, {right_prefix}_hidden)")
