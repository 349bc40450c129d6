"""Turning threads of messages that quote each other into chats, with built-in functions only.

Quoted passages are hashed and joined to the message that wrote them, which shows what each
message replies to. The reply trees are then cut into chains, in which every message answers the
one before it, and the quotes are left out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

# A line such as "On Monday, Kim wrote:" that leads into a quote.
ATTRIBUTION_PATTERN = r"(?md)^.*+(?<=wrote:|writes:|wrote: |writes: )\n(?=\s*+>)"
QUOTED_LINE_PATTERN = r"(?md)^[ \t]*+>.*+\n?"
QUOTE_PREFIX_PATTERN = r"(?md)^(?:[ \t]*+>)*+"

# Consecutive lines behind the same quote marks, which may be none.
QUOTE_LEVEL_PATTERN = r"(?md)^((?:[ \t]*+>)*+).*+(?:\n\1(?![ \t]*+>).*+)*+"

# Sentences and paragraphs survive the trimming and rewrapping of a quote, which lines do not.
PASSAGE_END_PATTERN = r"[.!?]\s|\n[ \t]*+\n"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]++"

SPAN_KEYS = ["conv_id", "span"]
LAST_WRITER_EXPR = "max(if(depth = 0, message, NULL))"

TURNS_PER_WINDOW = 4096
MESSAGES_PER_PART = 256
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def link_replies(messages: DataFrame) -> DataFrame:
    """Each message of ``(conv_id, turn, role, text)`` without its quotes, and what it replies to.

    Adds the keys ``message`` and ``parent``, structs of ``conv_id``, ``turn`` and a hash, and the
    numbers of distinct quoted passages ``n_quoted`` and of those traced ``n_linked``. A passage
    stems from the latest earlier turn of its thread that says it in its own words, regardless
    of case, spacing and punctuation. The parent is the origin of the shallowest quote level; then
    of most of its text; then the latest. Without a traced quote it is the turn numbered one less.

    Repeated rows count once, while different messages with one turn number all stay. A null
    text is empty, and a null role stays null. A message without ``conv_id`` or ``turn`` stands
    alone. Texts are read whole, and other columns are ignored.
    """
    parsed = materialize_with_stats(_parse_messages(messages))
    said = parsed.select("message.conv_id", "message.turn", "role", "text", "message")
    linked = said.join(_find_parent_links(parsed), "message")
    return linked.select(*said.columns, "parent", "n_quoted", "n_linked")


def build_conversations(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """The reply chains of ``link_replies``, in which every message appears exactly once.

    A message's earliest reply continues its chain, and every other reply begins a new one. A
    row is one ``part`` of at most ``messages_per_part`` messages of the chain that begins at
    ``first_turn`` of ``conv_id``. It has the turn ``reply_to`` that its first message answers,
    its ``messages`` (``turn``, ``role``, ``text``) in reply order, ``n_quoted`` and ``n_linked``.
    """
    parsed = materialize_with_stats(_parse_messages(messages))
    links = materialize_with_stats(_find_parent_links(parsed))
    heirs = (
        links.dropna(subset="parent")
        .groupBy("parent")
        .agg(F.min("message").alias("message"))
    )
    placed = links.join(_compute_chain_positions(heirs), "message", "left").withColumns(
        {
            "head": F.coalesce("head", "message"),
            "position": F.coalesce("position", F.lit(0)),
        }
    )
    chained = parsed.drop("levels").join(placed, "message")
    parts = chained.groupBy("head", F.expr(f"position div {messages_per_part} AS part"))
    numbered = "struct(position, struct(message.turn AS turn, role, text) AS said)"
    built = parts.agg(
        F.min_by("parent.turn", "position").alias("reply_to"),
        F.expr(f"sort_array(collect_list({numbered})).said AS messages"),
        F.sum("n_quoted").alias("n_quoted"),
        F.sum("n_linked").alias("n_linked"),
    )
    return built.selectExpr("head.conv_id", "head.turn AS first_turn", "*").drop("head")


def render_chat(messages: Column | str, template: str = CHAT_TEMPLATE) -> Column:
    """A conversation's ``messages`` as one text; ``template`` takes a role and a text.

    A null role is ``unknown``. A ``<|`` in a message gets a space, so that it cannot forge a turn.
    """

    def rendered(message: Column) -> Column:
        fields = (F.coalesce(message["role"], F.lit("unknown")), message["text"])
        return F.format_string(
            template, *(F.replace(f, F.lit("<|"), F.lit("< |")) for f in fields)
        )

    return F.array_join(F.transform(messages, rendered), "")


def format_chats(messages: DataFrame) -> DataFrame:
    """The rows of ``build_conversations``, with their ``turns`` and their rendered ``text``."""
    shown = {"turns": F.col("messages.turn"), "text": render_chat("messages")}
    return build_conversations(messages).withColumns(shown).drop("messages")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """The distinct messages with their key, ``role``, own ``text`` and hashed quote ``levels``.

    Quotes are hashed where they are read, so their text is never shuffled or stored.
    """
    key = F.expr(
        "struct(conv_id, turn, xxhash64(to_json(struct(role, text))) AS digest)"
    )
    lines = F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n?", "\n")
    body = F.regexp_replace(lines, ATTRIBUTION_PATTERN, "")
    keyed = messages.select(key.alias("message"), "role", body.alias("body"))
    own = F.btrim(F.regexp_replace("body", QUOTED_LINE_PATTERN, ""), F.lit("\n"))
    levels = F.transform(
        F.regexp_extract_all("body", F.lit(QUOTE_LEVEL_PATTERN), 0), _hash_quote_level
    )
    return keyed.select(
        "message", "role", own.alias("text"), levels.alias("levels")
    ).distinct()


def _hash_quote_level(level: Column) -> Column:
    """A level's quote ``depth``, 0 for the author's own text, and its hashed ``passages``."""

    def hashed(said: Column) -> Column:
        return F.struct(
            F.xxhash64(said).alias("passage"), F.length(said).alias("chars")
        )

    depth = F.regexp_count(F.regexp_extract(level, QUOTE_PREFIX_PATTERN, 0), F.lit(">"))
    cut = F.split(
        F.lower(F.regexp_replace(level, QUOTE_PREFIX_PATTERN, "")), PASSAGE_END_PATTERN
    )
    spelled = F.transform(
        cut, lambda said: F.regexp_replace(said, NON_ALPHANUMERIC_PATTERN, "")
    )
    passages = F.transform(F.array_remove(spelled, ""), hashed)
    return F.struct(depth.alias("depth"), passages.alias("passages"))


def _find_parent_links(parsed: DataFrame) -> DataFrame:
    """Each ``message`` with its ``parent``, ``n_quoted`` and ``n_linked``, and without its text."""
    by_origin = _trace_quote_origins(parsed).groupBy("message", "origin", "depth")
    origins = by_origin.agg(F.sum("chars").alias("chars"), F.count("*").alias("n"))
    votes = origins.groupBy("message").agg(
        F.expr(
            "max(if(origin IS NULL, NULL, struct(-depth, chars, origin))).origin AS quoted"
        ),
        F.sum("n").alias("n_quoted"),
        F.expr("sum(if(origin IS NULL, 0, n)) AS n_linked"),
    )
    keys = parsed.select("message.conv_id", "message.turn", "message")
    following = keys.withColumn("turn", F.expr("try_add(turn, 1)"))
    previous = following.groupBy("conv_id", "turn").agg(
        F.min("message").alias("previous")
    )
    placed = lookup_join(
        keys, materialize_with_stats(previous), ["conv_id", "turn"], "left"
    )
    return placed.join(votes, "message", "left").selectExpr(
        "message",
        "coalesce(quoted, previous) AS parent",
        "coalesce(n_quoted, 0) AS n_quoted",
        "coalesce(n_linked, 0) AS n_linked",
    )


def _trace_quote_origins(parsed: DataFrame) -> DataFrame:
    """The distinct quoted passages of each message, with the ``origin`` that last wrote them.

    A span is ``TURNS_PER_WINDOW`` turns of a thread. Its passages stay in one task, so that a
    message's votes are summed before the next shuffle. A span with more messages than turns is
    dealt into lanes by passage.
    """
    span = f"floor(message.turn / {TURNS_PER_WINDOW}) AS span"
    placed = parsed.selectExpr("message", "levels", "message.conv_id", span)
    lanes = F.ceil(F.count("*") / TURNS_PER_WINDOW).alias("lanes")
    spans = materialize_with_stats(placed.groupBy(*SPAN_KEYS).agg(lanes))
    passages = (
        lookup_join(placed, spans.filter("lanes > 1"), SPAN_KEYS, "left")
        .selectExpr(*SPAN_KEYS, "message", "lanes", "inline(levels)")
        .selectExpr(*SPAN_KEYS, "message", "lanes", "depth", "inline(passages)")
        .withColumn("lane", F.expr("pmod(passage, coalesce(lanes, 1))"))
        .drop("lanes")
    )
    threaded = passages.dropna(subset=SPAN_KEYS)
    carried = materialize_with_stats(_carry_forward_last_writers(threaded, spans))
    joined = lookup_join(threaded, carried, [*SPAN_KEYS, "passage"], "left")
    dealt = joined.repartition(*SPAN_KEYS, "lane").distinct()
    # Within a turn quotes sort first, so no message is the origin of a quote of its own turn.
    by_turn = Window.partitionBy(*SPAN_KEYS, "lane", "passage").orderBy(
        "message.turn", F.desc("depth")
    )
    near = F.expr(LAST_WRITER_EXPR).over(
        by_turn.rowsBetween(Window.unboundedPreceding, 0)
    )
    traced = dealt.withColumn("origin", F.coalesce(near, "carried"))
    alone = passages.filter("conv_id IS NULL OR span IS NULL").distinct()
    return traced.unionByName(alone, allowMissingColumns=True).filter("depth > 0")


def _carry_forward_last_writers(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """For threads of several spans, each passage's last writer before a span, as ``carried``."""
    long_threads = (
        spans.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    )
    spread = lookup_join(
        passages, materialize_with_stats(long_threads), ["conv_id"], "left_semi"
    )
    writers = spread.groupBy(*SPAN_KEYS, "passage").agg(
        F.expr(LAST_WRITER_EXPR).alias("writer")
    )
    by_span = Window.partitionBy("conv_id", "passage").orderBy("span")
    far = F.max("writer").over(by_span.rowsBetween(Window.unboundedPreceding, -1))
    return writers.select(*SPAN_KEYS, "passage", far.alias("carried")).dropna()


def _compute_chain_positions(heirs: DataFrame) -> DataFrame:
    """The ``head`` of each heir's chain and its ``position`` there, by pointer doubling.

    A chain of n messages takes about log n joins. No two open pointers lead to one message.
    """
    pointers = heirs.selectExpr(
        "message", "parent AS head", "1L AS position", "false AS done"
    )
    while (
        not (pointers := materialize_with_stats(pointers)).filter("NOT done").isEmpty()
    ):
        onward = pointers.toDF("head", "next_head", "distance", "next_done")
        followed = pointers.filter("NOT done").join(onward, "head", "left")
        jumped = followed.selectExpr(
            "message",
            "coalesce(next_head, head) AS head",
            "position + coalesce(distance, 0) AS position",
            "coalesce(next_done, true) AS done",
        )
        pointers = pointers.filter("done").union(jumped)
    return pointers.drop("done")
