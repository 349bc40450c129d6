"""Mixing sources to target weights as shards of fixed-length blocks, with built-in functions only.

Each source's words are laid end to end and cut into numbered blocks. Every output shard draws
how many of its slots each source fills. A source's slots are numbered across the shards and
mapped through a pseudorandom permutation of its blocks, a new one in each epoch. Only these
numbers are shuffled until the text of the mix is asked for.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.llm.documents import WORD_PATTERN, document_key
from shelfline.operators.skew import lookup_join, salted_join
from shelfline.workspace import materialize_with_stats

# A source is laid out in this many stretches side by side, so that no task holds all of it.
NUM_OFFSET_BUCKETS = 4096
DRAWS_PER_ROW = 2**14
PERMUTATION_STEPS = 32


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``share`` times the corpus' words, and repeats none over ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A planned mix. In its tables ``stream`` is a struct of the source, so that null joins too."""

    docs: DataFrame
    settings: MixSettings
    targets: DataFrame
    placed: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``.

        ``taken`` counts the row's words in the mix, repeats included.
        """
        row = ["stream", "start", "doc_id", "size"]
        used = self._pieces("left").groupBy(*row).agg(F.sum("n_words").alias("taken"))
        wordless = self.placed.filter("size = 0").selectExpr(*row, "0L AS taken")
        rows = lookup_join(
            materialize_with_stats(used.union(wordless)), self.targets, ["stream"]
        )
        return rows.select(
            "doc_id", "size", "source_size", "target", "taken", "stream.source"
        )

    def passages(self) -> DataFrame:
        """The text of the mix, with one row per document and block; words are joined by a space.

        The training order is ``shard``, ``slot``, ``at``. The other columns are ``source``,
        ``epoch``, ``block``, ``doc_id``, ``n_words`` and ``text``.
        """
        place = "struct(shard, slot, at, stream.source, epoch, block, doc_id, n_words) AS place"
        # A text is joined once, with all its pieces. Each repeated row has a start of its own.
        wanted = self._pieces("inner").filter("n_words > 0").groupBy("doc", "start")
        orders = wanted.agg(F.expr(f"collect_list(struct({place}, skip)) AS pieces"))
        texts = self.docs.select(document_key(), "text").distinct()
        joined = salted_join(materialize_with_stats(orders), texts, ["doc"])
        words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
        cut = joined.select("pieces", words).selectExpr(
            """inline(transform(pieces, p -> struct(
                p.place AS place,
                array_join(slice(words, int(p.skip) + 1, int(p.place.n_words)), ' ') AS text
            )))"""
        )
        return cut.select("place.*", "text")

    def blocks(self) -> DataFrame:
        """The ``passages`` put together: one row per slot, with its ``doc_ids`` and ``text``."""
        slots = self.passages().groupBy("shard", "slot", "source", "epoch", "block")
        parts = F.sort_array(F.collect_list(F.struct("at", "doc_id", "text")))
        return slots.agg(
            parts["doc_id"].alias("doc_ids"),
            F.sum("n_words").alias("n_words"),
            F.array_join(parts["text"], " ").alias("text"),
        )

    def _pieces(self, how: str) -> DataFrame:
        """Documents cut at block borders, and joined by block number to the slots taking them."""
        length = self.settings.block_words
        spanned = f"explode(sequence(start div {length}, (start + size - 1) div {length})) AS block"
        cut = self.placed.filter("size > 0").selectExpr("*", spanned)
        begin = f"greatest(start, block * {length})"
        end = f"least(start + size, block * {length} + coalesce(filled, 0))"
        return cut.join(self.slots, ["stream", "block"], how).selectExpr(
            "*",
            f"{begin} - start AS skip",
            f"{begin} % {length} AS at",
            f"greatest({end} - {begin}, 0) AS n_words",
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of ``docs`` by ``weights``, a table of ``source`` and ``weight``.

    Sources share the mix by weight. A target stops at ``max_epochs`` times its source's size, and
    the excess is shared out again. Every source gives its target, rounded to a whole word; for
    that, its last block in each epoch, and the last one drawn, may be short.

    A null source is a source like any other, and one without a positive weight gives nothing.
    Weights listed twice add up. Null and empty texts have no words, and long ones span many
    blocks. Each repeated row is a document of its own, and other columns are ignored. The result
    depends on the rows and the seed, not on their order or partitioning.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    sized = materialize_with_stats(
        docs.select(_source_key(), document_key(), "doc_id", size)
    )
    targets = materialize_with_stats(_compute_source_targets(sized, weights, settings))
    placed = materialize_with_stats(_with_start_offsets(sized, settings))
    slots = materialize_with_stats(
        _assign_slots(_sample_shard_counts(targets, settings), targets, settings)
    )
    return Mix(docs, settings, targets, placed, slots)


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The sources of ``docs`` in code-point order, null last, weighing ``cycle`` over and over."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[place % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where the pseudorandom permutation ``key`` of 0 to ``size - 1`` takes ``index``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which fits any size.
    """

    def swap_or_not(place: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - place, size)
        swaps = F.xxhash64(key, step, F.greatest(place, partner)) < 0
        return F.when(swaps, partner).otherwise(place)

    steps = F.sequence(F.lit(1), F.lit(PERMUTATION_STEPS))
    return F.aggregate(steps, index.cast("long"), swap_or_not)


def _source_key() -> Column:
    return F.struct(F.col("source").alias("source")).alias("stream")


def _before(value: Column | str, order: WindowSpec) -> Column:
    """The sum of ``value`` over the earlier rows of a window."""
    return F.coalesce(
        F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Deal a few rows over all cores, because each is about to become many."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Each source's ``target``, that in whole words as ``quota``, and the ``draws`` that give it.

    Sources fill up in the order of limit over weight. Supposing that those before some source are
    full gives a level of words per weight, and the true level is the highest of these.
    """
    positive = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = sized.groupBy("stream").agg(F.sum("size").alias("source_size"))
    limit = F.col("source_size") * settings.max_epochs
    everything = Window.partitionBy()
    filling = Window.orderBy((limit / F.col("weight")).asc_nulls_last(), "stream")
    words_left = F.sum("source_size").over(everything) * settings.share - _before(
        limit, filling
    )
    weight_left = F.sum("weight").over(everything) - _before("weight", filling)
    level = F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left))
    levels = sizes.join(positive, "stream", "left").withColumn("level", level)
    fair = F.coalesce(F.max("level").over(everything) * F.col("weight"), F.lit(0))
    length = settings.block_words
    return (
        levels.select(
            "stream", "source_size", F.least(limit, fair).cast("double").alias("target")
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / length))
        .selectExpr(
            "*",
            f"""if(quota = 0, 0, quota div source_size * blocks
                                 + ceil(quota % source_size / {length})) AS draws""",
        )
    )


def _with_start_offsets(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """Add the ``start`` of each document among its source's words, in a pseudorandom order."""
    rank = F.xxhash64("doc", F.lit(settings.seed))
    dealt = sized.withColumn("stretch", F.pmod(rank, F.lit(NUM_OFFSET_BUCKETS)))
    # Equal rows are laid out as one, so that not even they can crowd a stretch.
    copies = (
        dealt.groupBy(*dealt.columns)
        .count()
        .withColumn("words", F.expr("size * count"))
    )
    stretches = dealt.groupBy("stream", "stretch").agg(F.sum("size").alias("words"))
    begins = _before("words", Window.partitionBy("stream").orderBy("stretch")).alias(
        "begins"
    )
    within = _before(
        "words", Window.partitionBy("stream", "stretch").orderBy(rank, "doc")
    )
    starts = materialize_with_stats(stretches.select("stream", "stretch", begins))
    placed = copies.withColumn("within", within).join(starts, ["stream", "stretch"])
    each = placed.withColumn("copy", F.expr("explode(sequence(0L, count - 1))"))
    return each.selectExpr(*sized.columns, "begins + within + copy * size AS start")


def _sample_shard_counts(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """How many slots of each ``shard`` each source fills: a multinomial draw with fixed totals.

    An urn holds one ticket per block that a source owes, and the shards draw from it in turn.
    Their counts vary by chance, but all shards together meet every target exactly.
    """
    urn = targets.select(
        "stream",
        "draws",
        _before("draws", Window.orderBy("stream")).alias("first"),
        F.sum("draws").over(Window.partitionBy()).alias("tickets"),
    ).filter("draws > 0")
    lows = F.expr(f"explode(sequence(first, first + draws - 1, {DRAWS_PER_ROW}))")
    numbers = F.expr(
        f"explode(sequence(low, least(low + {DRAWS_PER_ROW}, first + draws) - 1))"
    )
    tickets = _repartition_across_cores(urn.withColumn("low", lows), "low").withColumn(
        "ticket", numbers
    )
    turn = permute_index(F.col("ticket"), F.col("tickets"), F.lit(settings.seed))
    drawn = tickets.select("stream", turn.alias("turn"))
    return drawn.groupBy(
        "stream", F.expr(f"turn div {settings.shard_blocks} AS shard")
    ).count()


def _assign_slots(
    counts: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """The source, ``epoch`` and ``block`` in each ``slot`` of a shard, and its ``filled`` words."""
    first = _before("count", Window.partitionBy("stream").orderBy("shard"))
    numbered = materialize_with_stats(counts.withColumn("first", first))
    length = settings.block_words
    draws = (
        _repartition_across_cores(lookup_join(numbered, targets, ["stream"]), "shard")
        .selectExpr("*", "explode(sequence(first, first + count - 1)) AS draw")
        .selectExpr("*", "draw div blocks AS epoch", "draw % blocks AS step")
        .selectExpr("*", f"xxhash64(stream, epoch, {settings.seed}) AS key")
    )
    # A source's short last block stays last in every epoch, so the words drawn so far are known.
    step = F.col("step")
    whole = F.expr(f"source_size div {length}")
    block = F.when(step < whole, permute_index(step, whole, F.col("key"))).otherwise(
        step
    )
    owed = F.expr("least(source_size, quota - epoch * source_size)") - step * length
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "stream", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shuffled) - 1).alias("slot"),
        "stream",
        "epoch",
        block.alias("block"),
        F.least(F.lit(length), owed).alias("filled"),
    )
