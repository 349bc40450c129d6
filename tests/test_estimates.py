"""Check that approximate queries match exact results within their error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfline.matching.queries import fuzzy_title_match
from shelfline.reports import estimates, queries
from tests.brute_force import find_similar_pairs, normalize_title
from tests.support import may_date, collect_rows, read_table_rows


def test_distinct_books(spark, data_dir):
    isbns = defaultdict(list)
    for book in read_table_rows(data_dir, "bronze_books"):
        for publisher in (book["publisher"] or "Unknown", None) if book["isbn"] else ():
            isbns[publisher].append(book["isbn"])
    actual = collect_rows(queries.approx_distinct_books(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(
        (p, len(rows)) for p, rows in isbns.items()
    )
    for publisher, _, estimate in actual:
        exact_count = len(set(isbns[publisher]))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for product in read_table_rows(data_dir, "bronze_web"):
        if 0 < (product["price_gbp"] or 0) < math.inf:
            prices[product["category"] or "Unknown"].append(product["price_gbp"])
    actual = collect_rows(queries.approx_price_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (c, len(rows)) for c, rows in prices.items()
    )
    for category, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            ranks = [
                n
                for n, value in enumerate(sorted(prices[category]), 1)
                if value == price
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_frequent_authors(spark, data_dir):
    counts = Counter(
        filter(
            None, (b["book_author"] for b in read_table_rows(data_dir, "bronze_books"))
        )
    )
    actual = collect_rows(queries.approx_frequent_authors(spark, data_dir))
    frequent_authors = {
        name for name in counts if counts[name] >= 0.005 * counts.total()
    }
    assert frequent_authors <= {row[0] for row in actual}
    for author, estimate, total in actual:
        assert total == counts.total()
        assert counts[author] >= 0.004 * total
        assert abs(estimate - counts[author]) <= 0.001 * total


def test_snapshot_overlap(spark, data_dir):
    book_isbns = defaultdict(set)
    lookup_isbns = defaultdict(set)
    for isbns_by_date, table in (
        (book_isbns, "bronze_books"),
        (lookup_isbns, "bronze_lookup"),
    ):
        for row in read_table_rows(data_dir, table):
            if row["isbn"]:
                isbns_by_date[row["ingestion_date"]].add(row["isbn"])
    actual = collect_rows(queries.approx_snapshot_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in book_isbns for b in lookup_isbns
    )
    for books_date, lookup_date, *counts in actual:
        a, b = book_isbns[books_date], lookup_isbns[lookup_date]
        for estimate, exact_isbns in zip(counts, (a, b, a & b)):
            assert abs(estimate - len(exact_isbns)) <= max(0.03 * len(a | b), 2)


def test_estimates_stay_within_bounds_beyond_sketch_capacity(spark):
    ids_df = spark.range(600_000).withColumn("ingestion_date", F.lit(may_date(1)))
    books_df = ids_df.selectExpr(
        "string(id) AS isbn",
        "if(id % 3 = 0, 'Large', 'Larger') AS publisher",
        "if(id % 200 = 0, 'in', if(id % 260 = 1, 'out', string(id))) AS book_author",
        "ingestion_date",
    )
    for _, exact_count, estimate in collect_rows(
        estimates.estimate_distinct_books(books_df)
    ):
        assert abs(estimate - exact_count) <= 0.05 * exact_count

    [(author, estimate, total)] = collect_rows(
        estimates.estimate_frequent_authors(books_df)
    )
    assert (author, total) == ("in", 600_000)
    assert abs(estimate - 3_000) <= 600

    lookup_df = ids_df.selectExpr("string(id + 200000) AS isbn", "ingestion_date")
    [(_, _, *counts)] = collect_rows(
        estimates.estimate_snapshot_overlap(books_df, lookup_df)
    )
    for estimate, exact_count in zip(counts, (600_000, 600_000, 400_000)):
        assert abs(estimate - exact_count) <= 0.03 * 800_000


def test_similar_titles(spark, data_dir):
    expected = find_similar_pairs(
        [
            normalize_title(product["title"])
            for product in read_table_rows(data_dir, "bronze_web")
        ],
        [
            normalize_title(book["book_title"])
            for book in read_table_rows(data_dir, "source_books")
        ],
        0.8,
    )
    actual = collect_rows(fuzzy_title_match(spark, data_dir))
    exact_matches = {pair for pair in expected if pair[0] == pair[1]}
    assert len(actual) == len(set(actual))
    assert exact_matches <= set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(
        0.05 * len(expected - exact_matches)
    )
