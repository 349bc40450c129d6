"""Evaluate the models on held-out products and title pairs."""

import math
from collections import Counter
from dataclasses import replace
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.learning import categories, linkage, prices, queries, segments, sql
from shelfline.schemas import EXPORT, PRODUCT, with_ingestion_date_field
from shelfline.sources.tables import load_table
from tests.brute_force import normalize_title
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    create_df,
    may_date,
    read_table_rows,
)


def filter_by_role(rows, role: str) -> list:
    return [row for row in rows if row.role == role]


def products(spark, *rows: dict):
    records = (
        {"product_page_url": str(index), "ingestion_date": may_date(1), **row}
        for index, row in enumerate(rows)
    )
    return create_df(spark, PRODUCT, records)


def test_every_product_gets_a_category_seen_in_training(spark, data_dir):
    result_df = queries.category_classifier(spark, data_dir)
    assert_matches_sql(
        result_df.drop("predicted_category"), data_dir, sql.CATEGORY_SPLITS
    )
    rows = result_df.collect()
    train_categories = {row.category for row in filter_by_role(rows, "train")}
    assert {row.predicted_category for row in rows} <= train_categories


@pytest.mark.parametrize(("size", "gain"), [("sf0.01", 0.2), ("sf0.1", 0.5)])
def test_classifier_beats_majority_class_baseline(spark, size, gain):
    rows = queries.category_classifier(spark, get_data_dir(size)).collect()
    [(majority_class, _)] = Counter(
        row.category for row in filter_by_role(rows, "train")
    ).most_common(1)
    holdout = filter_by_role(rows, "holdout")
    accuracy = np.mean([row.category == row.predicted_category for row in holdout])
    assert (
        accuracy >= np.mean([row.category == majority_class for row in holdout]) + gain
    )


def test_predicts_minority_class_when_majority_class_shares_its_tokens(spark):
    rows = [
        {"category": "Hot", "title": title, "upc": "9"} for title in ("sea", "map")
    ] * 600
    rows += [{"category": "Small", "title": "sea map", "upc": upc} for upc in "099999"]
    predictions_df = categories.predict_categories(products(spark, *rows)).where(
        "role = 'holdout'"
    )
    assert_rows_equal(predictions_df.select("predicted_category"), [("Small",)])


def test_every_product_gets_a_positive_expected_price(spark, data_dir):
    result_df = queries.price_model(spark, data_dir)
    assert_matches_sql(result_df.drop("expected_price_gbp"), data_dir, sql.PRICE_SPLITS)
    assert all(0 < row.expected_price_gbp < math.inf for row in result_df.collect())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_price_model_beats_median_baseline(spark, size):
    rows = queries.price_model(spark, get_data_dir(size)).collect()
    median_price = median(row.price_gbp for row in filter_by_role(rows, "train"))
    holdout = filter_by_role(rows, "holdout")
    error = median(abs(row.price_gbp - row.expected_price_gbp) for row in holdout)
    assert error <= 0.8 * median(abs(row.price_gbp - median_price) for row in holdout)


@pytest.mark.parametrize(
    ("model", "answer", "falsified"),
    [
        (categories.predict_categories, "category", "Leak"),
        (prices.expected_prices, "price_gbp", 1e6),
    ],
)
def test_holdout_labels_do_not_leak_into_model(spark, model, answer, falsified):
    products_df = load_table(spark, get_data_dir("sf0.01"), "bronze_web")
    products_df = products_df.dropDuplicates(["product_page_url"]).checkpoint()
    relabeled_df = products_df.withColumn(
        answer, F.when(F.col("upc").rlike("^[012]"), falsified).otherwise(F.col(answer))
    )
    assert_rows_equal(
        model(relabeled_df).drop(answer, "role"),
        model(products_df).drop(answer, "role"),
    )


def test_models_handle_insufficient_training_data(spark):
    def collect_predictions(model, *rows):
        return {row[-1] for row in model(products(spark, *rows)).collect()}

    assert collect_predictions(
        categories.predict_categories, {"category": "A", "upc": "0"}, {}
    ) == {None}
    rows_without_text = [{"category": "A"}, {"category": "B"}, {"category": "B"}]
    assert collect_predictions(categories.predict_categories, *rows_without_text) == {
        "B"
    }
    assert collect_predictions(
        prices.expected_prices, {"price_gbp": 5.0, "upc": "0"}, {}
    ) == {None}
    assert collect_predictions(
        prices.expected_prices, {"price_gbp": 1.0}, {"rating": "Unseen"}
    ) == {1.0}
    assert collect_predictions(
        segments.segment_products, *[{"price_gbp": 0.1}] * 3
    ) == {0}
    assert collect_predictions(
        segments.segment_products, {"price_gbp": 1.0}, {"price_gbp": 9.0}
    ) == {0, 1}


def test_every_priced_product_gets_a_segment(spark, data_dir):
    result_df = queries.product_segments(spark, data_dir)
    assert_matches_sql(result_df.drop("segment"), data_dir, sql.SEGMENT_FEATURES)
    assert {row.segment for row in result_df.collect()} <= set(range(8))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, size):
    result_pdf = queries.product_segments(spark, get_data_dir(size)).toPandas()
    features = result_pdf[segments.FEATURE_COLUMNS] / result_pdf[
        segments.FEATURE_COLUMNS
    ].std(ddof=0)
    residuals = features - features.groupby(result_pdf["segment"]).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.4 * features.size


def test_linked_books_exist_and_exact_title_matches_are_linked(spark, data_dir):
    result_df = queries.learned_book_linkage(spark, data_dir)
    assert_matches_sql(
        result_df.select("product_page_url", "title"), data_dir, sql.PRODUCT_TITLES
    )
    books = {
        (b["isbn"], b["book_title"]) for b in read_table_rows(data_dir, "bronze_books")
    }
    title_keys = {
        normalize_title(title) for isbn, title in books if isbn and isbn != "0000000000"
    } - {""}
    for row in result_df.collect():
        if row.outcome != "unmatched":
            assert (row.isbn, row.book_title) in books
            assert 0 < row.confidence <= 1
        if normalize_title(row.title) in title_keys and row.title.isascii():
            assert row.outcome in ("exact", "chosen")


def test_title_matcher_meets_holdout_precision_and_recall_thresholds(spark):
    titles_df = linkage.build_catalog_titles(
        load_table(spark, get_data_dir("sf0.1"), "bronze_books")
    )
    metrics = linkage.train_matcher(titles_df.checkpoint()).holdout_quality().first()
    assert metrics.precision >= 0.85
    assert metrics.recall >= 0.85


def test_links_title_variants_but_not_unrelated_titles(spark):
    data_dir = get_data_dir("sf0.01")
    books = [
        b
        for b in read_table_rows(data_dir, "bronze_books")
        if (b["isbn"] or "0").strip("0")
    ]
    titles = sorted(
        {b["book_title"] for b in books if 25 < len(b["book_title"] or "") < 60}
    )[::10]
    # Synthetic variants: a deleted character, and affixes that never appear in the catalog.
    variants = {title[:8] + title[9:]: title for title in titles}
    variants |= {f"{title} (Signed)": title for title in titles}
    affixed = {f"New: {title} (Paperback)": title for title in titles}
    unrelated = [f"Quite Another Story {number}" for number in range(20)]
    products_df = products(
        spark, *({"title": title} for title in [*variants, *affixed, *unrelated])
    )
    result_df = linkage.link_products(
        products_df, load_table(spark, data_dir, "bronze_books")
    )
    linked = {row.title: row.book_title for row in result_df.collect()}
    for expected in (variants, affixed):
        correct = [
            normalize_title(linked[variant]) == normalize_title(original)
            for variant, original in expected.items()
        ]
        assert np.mean(correct) >= 0.85
    assert not any(linked[title] for title in unrelated)


def test_links_title_that_is_a_substring_of_many_others(spark):
    titles = [
        "Pride and Prejudice",
        *(f"Pride and Prejudice Study Guide {n}" for n in range(30)),
    ]
    rows = [
        {
            "isbn": f"p{n}",
            "book_title": title,
            "book_author": f"Oak {n}",
            "ingestion_date": may_date(1),
        }
        for n, title in enumerate(titles)
    ]
    other_books_df = load_table(spark, get_data_dir("sf0.01"), "bronze_books")
    # The catalog entry and product listing are synthetic.
    products_df = products(spark, {"title": "New: Pride and Prejudice (Paperback)"})
    result_df = linkage.link_products(
        products_df,
        create_df(spark, with_ingestion_date_field(EXPORT), rows).union(other_books_df),
    )
    assert_rows_equal(result_df.select("outcome", "isbn"), [("respelled", "p0")])


def test_frequent_phrases_yield_all_candidates_despite_affixes(spark, hot_keys):
    similar_titles = ["war and peace", *(f"war and peace part {n}" for n in range(30))]
    distractors = ["new war", "peace signed", "new war and", "and peace signed"]
    books_df = spark.createDataFrame(
        [(title,) for title in similar_titles + distractors], "book_key string"
    )
    # Synthetic misspellings with prefix and suffix tokens that are rarer than the title's own.
    misspelled_keys = [f"signed war and pece new x{n}" for n in range(9)]
    affixed_key = "new war and peace signed"
    keys_df = spark.createDataFrame(
        [(key,) for key in [*misspelled_keys, affixed_key]], "key string"
    )
    candidates_df = linkage.find_candidate_titles(
        keys_df, linkage._build_phrase_index(books_df), crowded=4
    )
    expected = [
        (key, title)
        for key in misspelled_keys
        for title in similar_titles + distractors
    ]
    assert_rows_equal(
        candidates_df,
        expected
        + [(affixed_key, title) for title in [similar_titles[0], *distractors]],
    )


def test_prunes_frequent_phrase_candidates_without_losing_matches(spark):
    # All synthetic titles share two words, and the misspellings leave only those two intact.
    letters = np.random.default_rng(0).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (150, 2, 12)
    )
    word_pairs = [["".join(word) for word in title] for title in letters]
    rows = [
        {
            "isbn": f"{n}-{author}",
            "book_title": f"The {a} of {b}",
            "book_author": f"{a} {author}",
        }
        for n, (a, b) in enumerate(word_pairs)
        for author in range(1 + n % 3)
    ]
    books_df = linkage.build_catalog_titles(
        create_df(spark, with_ingestion_date_field(EXPORT), rows)
    ).checkpoint()
    misspelled_keys = [
        (f"the {a[1 + n % 9 :]} of {b[1 + n % 7 :]}",)
        for n, (a, b) in enumerate(word_pairs)
    ]
    keys_df = spark.createDataFrame(misspelled_keys, "key string").checkpoint()
    trained_matcher = linkage.train_matcher(books_df)
    assert trained_matcher.scorer == "model"
    candidates_df = linkage.find_candidate_titles(
        keys_df, trained_matcher.index
    ).checkpoint()
    assert candidates_df.count() == 150 * 150
    for matcher in (trained_matcher, replace(trained_matcher, model=None)):
        scored_df = matcher.score(
            candidates_df.join(books_df, "book_key").withColumn("named", F.lit(False))
        )
        title_scores_df = scored_df.groupBy("key", "book_key").agg(
            F.sum("probability").alias("together")
        )
        accepted_df = title_scores_df.where(
            F.col("together") >= linkage.MIN_MATCH_PROBABILITY
        ).drop("together")
        retained_pairs = matcher.plausible_titles(keys_df, books_df).collect()
        assert set() < set(accepted_df.collect()) <= set(retained_pairs)
        assert len(retained_pairs) <= 2 * 150


def test_each_training_candidate_is_generated_exactly_once(spark):
    # Synthetic titles that share frequent phrases, rare phrases or both with the query keys.
    titles = [
        "war",
        "peace",
        "war and peace",
        *(f"war and peace part {n}" for n in range(12)),
    ]
    books_df = spark.createDataFrame(
        [(t, a) for t in titles for a in "ab"], ["book_key", "author"]
    )
    keys = [
        "peace or war",
        "peace or war",
        "war and pece part 3",
        "new war and peace",
        "3",
        "x",
    ]
    keys_df = spark.createDataFrame(list(enumerate(keys)), ["draw", "key"]).checkpoint()
    index = linkage._build_phrase_index(books_df)
    pairs_df = linkage.find_candidate_titles(keys_df.select("key").distinct(), index)
    expected_df = pairs_df.join(keys_df, "key").join(books_df, "book_key")
    assert_rows_equal(
        linkage._find_candidate_books(keys_df, books_df, index).select(
            expected_df.columns
        ),
        expected_df,
    )


@pytest.mark.parametrize("scorer", ["model", "similarity"])
def test_shared_title_is_resolved_by_author_mention_then_frequency(spark, scorer):
    base_row = {"book_title": "Shared Title", "ingestion_date": may_date(1)}
    rows = [
        base_row
        | {"isbn": "1", "book_author": "Ann Oak" if scorer == "model" else None}
    ] * 3
    rows += [base_row | {"isbn": "2", "book_author": "Elm, Bo"}]
    books_df = create_df(spark, with_ingestion_date_field(EXPORT), rows)
    if scorer == "model":
        books_df = books_df.union(
            load_table(spark, get_data_dir("sf0.01"), "bronze_books")
        )
    descriptions = ["A fine book.", "The new novel by Bo Elm."]
    products_df = products(
        spark,
        *({"title": "Shared title", "description": text} for text in descriptions),
    )
    result_df = linkage.link_products(products_df, books_df).select(
        "product_page_url", "isbn", "scorer"
    )
    assert_rows_equal(result_df, [("0", "1", scorer), ("1", "2", scorer)])


def test_models_are_accurate_for_both_rare_and_common_categories(spark):
    rows = [
        {
            "category": f"c{n}",
            "title": f"the w{n}",
            "price_gbp": 5.0 + n % 2 * 195,
            "upc": upc,
        }
        for n in range(2_500)
        for upc in ["0", *"9" * (1 if n >= 2_000 else 3)]
    ]
    classified_df = categories.predict_categories(products(spark, *rows)).where(
        "role = 'holdout'"
    )
    assert classified_df.where("category = predicted_category").count() == 2_500
    priced_df = prices.expected_prices(products(spark, *rows)).where("role = 'holdout'")
    assert (
        priced_df.where("abs(price_gbp - expected_price_gbp) < 0.01").count() == 2_500
    )
