"""Record linkage between scraped products and catalog books.

The products are unlabelled, so training data is generated from the catalog. Catalog titles are
perturbed to mimic shop listings and searched for like scraped titles; a candidate with the same
author as the source book is a positive example. From these pairs a model learns which differences
to tolerate, and how to rank books that share a title.

A common phrase pairs many products with much of the catalog. These pairs are filtered in the join
task that generates them, so only those that could be accepted are shuffled.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.isbn import PLACEHOLDER_ISBN, normalize_isbn_code, isbn_status
from shelfline.functions.text import (
    is_non_empty,
    match_key,
    person_key,
    repair_misdecoded,
    trigrams,
    words,
)
from shelfline.operators.overlap import overlap_upper_bound, with_set_bitmap
from shelfline.operators.ranking import first_per_group
from shelfline.operators.similarity import (
    MAX_BUCKET_SIZE,
    TOLERANCE,
    jaccard,
    find_similar_texts,
)
from shelfline.operators.skew import lookup_join, salted_join, with_group_aggregates
from shelfline.products.current import URL, get_current_products
from shelfline.session import run_concurrently
from shelfline.workspace import materialize, materialize_with_stats

CANDIDATE_SIMILARITY_THRESHOLD = 0.8
MIN_MATCH_PROBABILITY = 0.5
MAX_TYPO_EDITS = 2
HOLDOUT_MODULUS = 5

# Approximate number of books whose titles are perturbed to generate training data.
TRAINING_SAMPLE_SIZE = 5_000

# Maximum words in a phrase, and maximum title frequency for a phrase to count as rare. A title is
# looked up by all its rare phrases, plus the rarest phrase covering each word, however common.
MAX_PHRASE_WORDS = 3
RARE_PHRASE_MAX_TITLES = 10

# Approximate cap, per core, on the number of join tiles that one phrase's pairs are split into.
TILES_PER_CORE = 4
TILE_JOIN_KEYS = ["phrase", "key_share", "book_key_share"]

# Width, in machine words, of the bitmap signatures for a key's trigram and word sets.
SIGNATURE_WIDTHS = {"grams": 4, "terms": 1}

MAX_NAME_WORDS = 4
BEST_MATCH_ORDER = ["-probability", "book_key", "isbn"]


@dataclass(frozen=True)
class TitleMatcher:
    """A trained scorer for candidate books, with its phrase index and labelled holdout set."""

    model: LogisticRegressionModel | None
    index: DataFrame
    holdout: DataFrame

    @property
    def scorer(self) -> str:
        """The scoring method: ``model``, or ``similarity`` if training data was insufficient."""
        return "similarity" if self.model is None else "model"

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the ``probability`` that ``key`` matches the candidate book in each row.

        The input column ``named`` indicates whether the product text mentions the book's author.
        """
        if self.model is None:
            similarity = F.coalesce(
                jaccard(trigrams("key"), trigrams("book_key")), F.lit(1)
            )
            author_prior = F.when(F.col("named"), 1).otherwise(F.col("author_share"))
            return pairs.withColumn("probability", similarity * author_prior)
        # Holdout pairs already have their token sets.
        untokenized = [
            key for key in ("key", "book_key") if f"{key}_grams" not in pairs.columns
        ]
        scored = self.model.transform(
            _with_features(_with_token_sets(pairs, *untokenized))
        )
        return scored.select(
            *pairs.columns, vector_to_array("probability")[1].alias("probability")
        )

    def plausible_titles(self, keys: DataFrame, books: DataFrame) -> DataFrame:
        """Return :func:`find_candidate_titles` pairs, pruning those that provably score too low."""
        if self.model is None:
            titles = books.select("book_key").distinct()
            titles = titles.withColumn("needed", F.lit(MIN_MATCH_PROBABILITY))
            bounds = [_feature_upper_bounds()["grams_jaccard"]]
        else:
            weights = dict(
                zip(_pair_features(), self.model.coefficients.toArray().tolist())
            )
            titles = _compute_log_odds_thresholds(books, weights["author_share"])
            bounds = [
                bound + self.model.intercept
                for bound in _log_odds_upper_bounds(weights)
            ]
        probes, contained_titles = _search_index(keys, self.index)
        queries, titles = run_concurrently(
            keys.sparkSession,
            lambda: _with_signatures(keys, "key"),
            lambda: _with_signatures(titles, "book_key"),
        )
        tiled_keys, tiled_titles = _assign_join_tiles(
            probes, self.index, queries, titles, MAX_BUCKET_SIZE
        )
        candidates = tiled_titles.join(tiled_keys, TILE_JOIN_KEYS)
        for bound in bounds:
            candidates = candidates.filter(bound >= F.col("needed") - TOLERANCE)
        return candidates.select("key", "book_key").union(contained_titles).distinct()

    def holdout_quality(self) -> DataFrame:
        """Return one row of holdout metrics: number of ``pairs``, ``precision`` and ``recall``."""
        is_accepted = F.col("probability") >= MIN_MATCH_PROBABILITY
        is_match = F.col("label") == 1
        true_positives = F.count_if(is_accepted & is_match)
        return self.score(self.holdout).agg(
            F.count("*").alias("pairs"),
            F.try_divide(true_positives, F.count_if(is_accepted)).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_match)).alias("recall"),
        )


def link_products(scraped: DataFrame, raw_books: DataFrame) -> DataFrame:
    """Link each current product to its most likely catalog book, with a ``confidence`` score.

    ``outcome`` is ``exact`` if one ISBN has the title, ``chosen`` if several do, ``respelled`` if
    a fuzzy match was accepted, and ``unmatched`` otherwise. ``scorer`` records the scoring method.
    """
    keyed_products = get_current_products(scraped, "title", "description").withColumn(
        "key", match_key(repair_misdecoded("title"))
    )
    spark = scraped.sparkSession
    books, products = run_concurrently(
        spark,
        lambda: materialize(build_catalog_titles(raw_books)),
        lambda: materialize(keyed_products),
    )
    keys = products.select("key").filter(is_non_empty("key")).distinct()
    catalog_keys = books.select(F.col("book_key").alias("key"))
    # A key with an exact catalog match always links to that title, so it skips the fuzzy search.
    unmatched_keys = materialize_with_stats(keys.join(catalog_keys, "key", "anti"))
    matcher, similar_pairs = run_concurrently(
        spark,
        lambda: train_matcher(books),
        lambda: materialize_with_stats(
            find_similar_texts(
                unmatched_keys, catalog_keys, CANDIDATE_SIMILARITY_THRESHOLD
            )
        ),
    )
    pairs = (
        matcher.plausible_titles(unmatched_keys, books)
        .union(similar_pairs.select("left", "right"))
        .union(keys.select("key", F.col("key").alias("book_key")))
    )
    candidates = (
        pairs.distinct().join(books, "book_key").withColumn("named", F.lit(False))
    )
    title_matches = materialize(
        salted_join(products, _select_best_matches(matcher.score(candidates)), ["key"])
    )
    author_matches = matcher.score(_match_by_author_mention(title_matches, books))
    all_matches = (
        title_matches.select(author_matches.columns).union(author_matches).drop("key")
    )
    best_matches = first_per_group(all_matches, [URL], [*map(F.expr, BEST_MATCH_ORDER)])
    return products.join(best_matches, URL, "left").select(
        URL,
        "title",
        F.when(F.isnull("isbn"), "unmatched")
        .when(F.col("key") != F.col("book_key"), "respelled")
        .when(F.col("one_isbn"), "exact")
        .otherwise("chosen")
        .alias("outcome"),
        "isbn",
        "book_title",
        F.col("probability").alias("confidence"),
        F.lit(matcher.scorer).alias("scorer"),
    )


def build_catalog_titles(raw_books: DataFrame) -> DataFrame:
    """Return one row per ``book_key`` and ``author``, with the book's canonical edition.

    Editions are ranked by ISBN validity, then by listing count. ``author_share`` is the book's
    fraction of the rows with its title, and ``one_isbn`` is true if the title has a single ISBN.
    """
    listings = (
        raw_books.filter(is_non_empty("isbn") & (F.col("isbn") != PLACEHOLDER_ISBN))
        .groupBy("isbn", "book_title", "book_author")
        .count()
    )
    author = F.nullif(person_key("book_author"), F.lit(""))
    edition = F.struct(
        isbn_status(normalize_isbn_code("isbn")) != "valid",
        F.negative("count"),
        "isbn",
        "book_title",
    )
    books = (
        listings.withColumn("edition", edition)
        .groupBy(match_key("book_title").alias("book_key"), author.alias("author"))
        .agg(
            F.sum("count").alias("rows"),
            F.min("edition").alias("edition"),
            F.min("isbn").alias("low"),
            F.max("isbn").alias("high"),
        )
    )
    title_aggs = (
        F.sum("rows").alias("title_rows"),
        (F.min("low") == F.max("high")).alias("one_isbn"),
    )
    return with_group_aggregates(
        books.filter(is_non_empty("book_key")), ["book_key"], *title_aggs
    ).selectExpr(
        "book_key",
        "author",
        "edition.isbn",
        "edition.book_title",
        "rows / title_rows AS author_share",
        "one_isbn",
    )


def train_matcher(
    books: DataFrame, sample_size: int = TRAINING_SAMPLE_SIZE
) -> TitleMatcher:
    """Train a matcher on about ``sample_size`` books from :func:`build_catalog_titles`.

    About a fifth of the sample is held out for evaluation.
    """
    index = _build_phrase_index(books)
    book_hash = F.xxhash64("book_key", "author")
    sample = books.dropna(subset="author").filter(
        F.pmod(book_hash, books.count() + 1) < sample_size
    )
    query_columns = {
        "key": _perturb_title(book_hash),
        "meant": F.col("author"),
        "draw": book_hash,
    }
    queries = materialize(sample.withColumns(query_columns).select(*query_columns))
    # Simulate author mentions: some product texts name the true author, and a few name another.
    is_match = F.col("author").eqNullSafe(F.col("meant"))
    mentions_author = F.pmod(F.xxhash64("draw", "author"), 1_000) < F.when(
        is_match, 200
    ).otherwise(1)
    pairs = (
        _find_candidate_books(queries, books.dropna(subset="author"), index)
        .withColumns({"label": is_match.cast("double"), "named": mentions_author})
        .withColumn("held_out", F.pmod(F.xxhash64("meant"), HOLDOUT_MODULUS) == 0)
    )
    examples = _with_features(pairs.filter("NOT held_out")).select("label", "features")
    train = materialize_with_stats(examples)
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    estimator = LogisticRegression(regParam=0.001, maxIter=15)
    model = None if min_label == max_label else estimator.fit(train)
    return TitleMatcher(model, index, pairs.filter("held_out"))


def find_candidate_titles(
    keys: DataFrame, index: DataFrame, crowded: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Pair each distinct ``key`` with every candidate ``book_key`` in a matcher's ``index``.

    A title is a candidate if the key contains it in full, if they share a rare phrase, or if it
    has the rarest phrase covering any word of the key. Probes are selected per word, so words added
    by a shop cannot displace the book's own, and no phrase is excluded for being too common.
    """
    probes, contained_titles = _search_index(keys, index)
    tiled_keys, tiled_titles = _assign_join_tiles(
        probes, index, keys, _get_indexed_titles(index), crowded
    )
    return (
        tiled_titles.join(tiled_keys, TILE_JOIN_KEYS)
        .select("key", "book_key")
        .union(contained_titles)
        .distinct()
    )


def _find_candidate_books(
    queries: DataFrame, books: DataFrame, index: DataFrame
) -> DataFrame:
    """Pair each query row once with each of its candidate books, and add their token sets.

    Candidates are defined as in :func:`find_candidate_titles`. Common phrases generate nearly all
    pairs, so each such pair is kept only under its lexicographically first shared common phrase,
    which deduplicates them without a shuffle.
    """
    probes, contained_titles = _search_index(queries.select("key").distinct(), index)
    title, phrase = F.col("book_key"), F.col("phrase")
    is_common = F.col("titles") > RARE_PHRASE_MAX_TITLES
    common_phrases = probes.groupBy("key").agg(
        F.collect_list(F.when(is_common, phrase)).alias("common")
    )
    tokenized_queries = materialize_with_stats(
        _with_token_sets(queries.join(common_phrases, "key"), "key")
    )
    tiled_keys, tiled_books = _assign_join_tiles(
        probes.filter(is_common), index, tokenized_queries, books, MAX_BUCKET_SIZE
    )
    common_pairs = _with_token_sets(tiled_books, "book_key").join(
        tiled_keys, TILE_JOIN_KEYS
    )
    common_pairs = common_pairs.filter(
        ~F.exists(
            "common", lambda other: (other < phrase) & _contains_phrase(title, other)
        )
    )
    rare_pairs = (
        probes.filter(~is_common).join(index, "phrase").select("key", "book_key")
    )
    extra_pairs = (
        rare_pairs.union(contained_titles)
        .distinct()
        .join(books, "book_key")
        .join(tokenized_queries, "key")
    )
    extra_pairs = _with_token_sets(
        extra_pairs.filter(
            ~F.exists("common", lambda other: _contains_phrase(title, other))
        ),
        "book_key",
    )
    return common_pairs.select(extra_pairs.columns).union(extra_pairs).drop("common")


def _search_index(keys: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each key's probe phrases, and the catalog titles that it contains in full."""
    key_phrases = materialize_with_stats(_explode_phrases(keys, "key"))
    distinct_phrases = materialize_with_stats(key_phrases.select("phrase").distinct())
    matched_phrases = materialize_with_stats(
        salted_join(
            key_phrases, _summarize_phrases(index, distinct_phrases), ["phrase"]
        )
    )
    return _select_probe_phrases(matched_phrases), _find_contained_titles(
        matched_phrases, index
    )


def _contains_phrase(key: Column, phrase: Column) -> Column:
    """Check whether ``key`` contains ``phrase`` on word boundaries."""
    space = F.lit(" ")
    return F.concat(space, key, space).contains(F.concat(space, phrase, space))


def _word_ngrams(terms: Column, max_length: int) -> Column:
    """Return all n-grams of one to ``max_length`` terms."""

    def ngrams_at(_: Column, start: Column) -> Column:
        return F.array(
            [F.slice(terms, start + 1, length) for length in range(1, max_length + 1)]
        )

    return F.flatten(F.transform(terms, ngrams_at))


def _explode_phrases(df: DataFrame, key: str) -> DataFrame:
    """Explode each key into ``phrase`` rows with 1-based ``first`` and ``last`` word positions."""
    return (
        df.select(key, F.split(key, " ").alias("terms"))
        .selectExpr("*", "explode(sequence(1, size(terms))) AS first")
        .selectExpr(
            "*", f"explode(sequence(first, first + {MAX_PHRASE_WORDS - 1})) AS last"
        )
        .filter("last <= size(terms)")
        .withColumn(
            "phrase", F.expr("array_join(slice(terms, first, last - first + 1), ' ')")
        )
        .drop("terms")
    )


def _build_phrase_index(books: DataFrame) -> DataFrame:
    """Build an inverted index from ``phrase`` to ``book_key``.

    ``opens`` flags the longest phrase that is a prefix of the title.
    """
    phrases = _explode_phrases(books.select("book_key").distinct(), "book_key")
    is_prefix = F.expr(
        f"any(first = 1 AND (last = {MAX_PHRASE_WORDS} OR phrase = book_key)) AS opens"
    )
    return materialize_with_stats(phrases.groupBy("book_key", "phrase").agg(is_prefix))


def _get_indexed_titles(index: DataFrame) -> DataFrame:
    """Return the distinct ``book_key`` values in the index."""
    return index.filter("opens").select("book_key")


def _summarize_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count ``titles`` per given phrase, and collect the word ``lengths`` of those it prefixes."""
    length = F.when(F.col("opens"), F.size(F.split("book_key", " "))).alias("length")
    postings = lookup_join(
        index.select("phrase", length), phrases, ["phrase"], "left_semi"
    )
    lengths = F.collect_set("length").alias("lengths")
    return postings.groupBy("phrase").agg(F.count("*").alias("titles"), lengths)


def _select_probe_phrases(matched_phrases: DataFrame) -> DataFrame:
    """From each key's indexed phrases, select the rare ones and the rarest covering each word."""
    phrases_by_word = matched_phrases.withColumn(
        "word", F.explode(F.sequence("first", "last"))
    )
    rarest = first_per_group(
        phrases_by_word.drop("lengths"), ["key", "word"], ["titles", "phrase"]
    )
    rare = matched_phrases.filter(F.col("titles") <= RARE_PHRASE_MAX_TITLES)
    columns = ["key", "phrase", "titles"]
    return materialize_with_stats(
        rare.select(columns).union(rarest.select(columns)).distinct()
    )


def _assign_join_tiles(
    probes: DataFrame,
    index: DataFrame,
    keys: DataFrame,
    titles: DataFrame,
    crowded: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``keys`` and ``titles`` so a join on ``TILE_JOIN_KEYS`` pairs them per probe phrase.

    Each combination of salts is a tile with about ``crowded`` rows per side. Once a phrase has
    enough tiles to occupy every core, the tiles grow instead, keeping replication linear in the
    row count.
    """
    max_tiles = TILES_PER_CORE * probes.sparkSession.sparkContext.defaultParallelism
    tile_size = F.greatest(
        F.lit(crowded), F.sqrt(F.count("*") / max_tiles * F.max("titles"))
    )
    salt_counts = probes.groupBy("phrase").agg(
        F.least(F.ceil(F.count("*") / tile_size), F.lit(max_tiles)).alias("key_shares"),
        F.least(F.ceil(F.max("titles") / tile_size), F.lit(max_tiles)).alias(
            "book_key_shares"
        ),
    )
    salt_counts = materialize_with_stats(salt_counts)

    def add_salts(
        phrases: DataFrame, df: DataFrame, key: str, other_key: str
    ) -> DataFrame:
        postings = lookup_join(phrases.select(key, "phrase"), salt_counts, ["phrase"])
        return postings.join(df, key).selectExpr(
            *df.columns,
            "phrase",
            f"pmod(xxhash64({key}), {key}_shares) AS {key}_share",
            f"explode(sequence(0L, {other_key}_shares - 1)) AS {other_key}_share",
        )

    # Spark's size estimate ignores row replication across tiles, so prevent a broadcast join.
    tiled_keys = add_salts(probes, keys, "key", "book_key").hint("merge")
    return tiled_keys, add_salts(index, titles, "book_key", "key").repartition(
        *TILE_JOIN_KEYS
    )


def _find_contained_titles(matched_phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each ``key`` with every ``book_key``, of any length, that is a word n-gram of it."""
    ngrams = matched_phrases.withColumn("length", F.explode("lengths")).selectExpr(
        "key", "array_join(slice(split(key, ' '), first, length), ' ') AS book_key"
    )
    return salted_join(
        ngrams, _get_indexed_titles(index), ["book_key"], "left_semi"
    ).select("key", "book_key")


def _perturb_title(seed: Column) -> Column:
    """Add seeded noise to ``book_key``: maybe drop a character, prepend a word or append a word."""

    def random_int(salt: int, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(salt)), upper_bound)

    def noise_word(salt: int) -> Column:
        return F.when(
            random_int(salt, 3) == 0, F.lower(F.hex(random_int(salt + 1, 2**28)))
        )

    position = random_int(1, F.length("book_key")).cast("int") + 1
    typo = F.when(random_int(0, 4) == 0, F.overlay("book_key", F.lit(""), position, 1))
    return match_key(
        F.concat_ws(" ", noise_word(2), F.coalesce(typo, "book_key"), noise_word(4))
    )


def _select_best_matches(scored: DataFrame) -> DataFrame:
    """Select each key's most likely book from its exact title, or else its best accepted title."""
    ranked_book = F.struct(*map(F.expr, BEST_MATCH_ORDER), F.struct("*").alias("book"))
    titles = scored.groupBy("key", "book_key").agg(
        F.sum("probability").alias("together"), F.min(ranked_book)["book"].alias("book")
    )
    is_exact = F.col("key") == F.col("book_key")
    accepted = titles.filter(is_exact | (F.col("together") >= MIN_MATCH_PROBABILITY))
    best = first_per_group(
        accepted, ["key"], [is_exact.desc(), F.desc("together"), "book_key"]
    )
    return best.select("book.*")


def _match_by_author_mention(title_matches: DataFrame, books: DataFrame) -> DataFrame:
    """For titles with several authors, return the books whose author the product text mentions."""
    text = F.concat_ws(
        " ", repair_misdecoded("title"), repair_misdecoded("description")
    )
    ambiguous = title_matches.filter("author_share < 1").withColumn(
        "terms", words(text)
    )
    ngrams = _word_ngrams(F.col("terms"), MAX_NAME_WORDS)
    names = F.array_distinct(
        F.transform(ngrams, lambda ngram: F.array_join(F.sort_array(ngram), " "))
    )
    mentions = ambiguous.select(
        URL, "key", "book_key", F.explode(names).alias("author")
    )
    return mentions.join(books, ["book_key", "author"]).withColumn("named", F.lit(True))


def _hashed_token_sets(key: str) -> dict[str, Column]:
    """Return a key's distinct trigrams and words, hashed to 64 bits for faster comparison."""
    sets = {"grams": trigrams(key), "terms": F.array_distinct(F.split(key, " "))}
    return {
        name: F.transform(tokens, lambda token: F.xxhash64(token))
        for name, tokens in sets.items()
    }


def _with_token_sets(df: DataFrame, *keys: str) -> DataFrame:
    sets = {
        f"{key}_{name}": hashes
        for key in keys
        for name, hashes in _hashed_token_sets(key).items()
    }
    return df.withColumns(sets)


def _pair_features() -> dict[str, Column]:
    """Return a pair's features: token overlap, containment, typos, length and author signals."""
    key, book_key = F.col("key"), F.col("book_key")
    features = {
        "holds": (key.contains(book_key) | book_key.contains(key)).cast("double"),
        "typo": (F.levenshtein(key, book_key, MAX_TYPO_EDITS) >= 0).cast("double"),
        "length": F.log(F.least(F.length(key), F.length(book_key))),
        "author_share": F.log("author_share"),
        "named": F.col("named").cast("double"),
    }
    for name in SIGNATURE_WIDTHS:
        sizes = F.size(f"key_{name}"), F.size(f"book_key_{name}")
        features |= _overlap_features(name, F.col(f"shared_{name}"), *sizes)
    return features


def _overlap_features(
    name: str, overlap: Column, left_size: Column, right_size: Column
) -> dict[str, Column]:
    """Compute Jaccard similarity and the overlap coefficient from intersection and set sizes."""
    return {
        f"{name}_jaccard": F.try_divide(overlap, left_size + right_size - overlap),
        f"{name}_contained": F.try_divide(overlap, F.least(left_size, right_size)),
    }


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add the ``features`` vector to pairs that already have token sets."""
    overlaps = {
        f"shared_{name}": F.size(F.array_intersect(f"key_{name}", f"book_key_{name}"))
        for name in SIGNATURE_WIDTHS
    }
    values = F.array([F.zeroifnull(feature) for feature in _pair_features().values()])
    return pairs.withColumns(overlaps).withColumn("features", array_to_vector(values))


def _with_signatures(df: DataFrame, key: str) -> DataFrame:
    """Add the log length and bitmap signatures of ``key``, used to bound its pair features."""
    signatures = df.withColumn(f"{key}_length", F.log(F.length(key)))
    for name, hashes in _hashed_token_sets(key).items():
        signatures = with_set_bitmap(
            signatures, f"{key}_{name}", hashes, SIGNATURE_WIDTHS[name]
        )
    return materialize_with_stats(signatures).fillna(0)


def _feature_upper_bounds() -> dict[str, Column]:
    """Return upper bounds on the similarity features, computed from two keys' signatures.

    A key contained in the other shares all its trigrams, and one edit changes at most three.
    """

    def overlap_and_sizes(name: str) -> tuple[Column, Column, Column]:
        sides = f"key_{name}", f"book_key_{name}"
        sizes = (F.col(f"{side}_size") for side in sides)
        return overlap_upper_bound(*sides, SIGNATURE_WIDTHS[name]), *sizes

    max_overlap, left_size, right_size = overlap_and_sizes("grams")
    bounds = _overlap_features(
        "grams", max_overlap, left_size, right_size
    ) | _overlap_features("terms", *overlap_and_sizes("terms"))
    return {
        "holds": (max_overlap >= F.least(left_size, right_size)).cast("double"),
        "typo": (
            max_overlap >= F.greatest(left_size, right_size) - 3 * MAX_TYPO_EDITS
        ).cast("double"),
        **{name: F.coalesce(bound, F.lit(1.0)) for name, bound in bounds.items()},
    }


def _log_odds_upper_bounds(weights: dict[str, float]) -> list[Column]:
    """Return a cheap and a tight upper bound on the title features' contribution to the log odds.

    Both are computed from signatures. Similarity features with negative weights count as zero.
    """
    bounds = _feature_upper_bounds()
    positive_weights = {name: weights[name] for name in bounds if weights[name] > 0}
    length_term = F.least("key_length", "book_key_length") * weights["length"]
    # Similarity features are at most one, and ``grams_contained`` bounds all three of these.
    trigram_weight = sum(
        positive_weights.get(name, 0)
        for name in ("holds", "grams_jaccard", "grams_contained")
    )
    cheap_bound = (
        length_term
        + bounds["grams_contained"] * trigram_weight
        + (sum(positive_weights.values()) - trigram_weight)
    )
    return [
        cheap_bound,
        sum(
            (bounds[name] * weight for name, weight in positive_weights.items()),
            length_term,
        ),
    ]


def _compute_log_odds_thresholds(
    books: DataFrame, author_share_weight: float
) -> DataFrame:
    """Compute the log odds ``needed`` to accept each ``book_key``, excluding author features.

    A title's score is the sum of its books' probabilities. Probability is concave in the odds, so
    that sum is at most what it would be if every book had the mean odds (Jensen's inequality).
    """
    per_book_prob = MIN_MATCH_PROBABILITY / F.count("*")
    mean_author_factor = F.avg(F.pow("author_share", author_share_weight))
    return books.groupBy("book_key").agg(
        F.log(per_book_prob / (1 - per_book_prob) / mean_author_factor).alias("needed")
    )
