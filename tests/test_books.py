"""Tests for the book jobs using small, hand-written datasets."""

from shelfline.books import history, merging
from shelfline.books.cleaning import clean_books
from shelfline.schemas import EXPORT, LOOKUP, with_ingestion_date_field
from tests.support import assert_rows_equal, create_df, may_date, collect_rows


def snapshots(spark, *rows: tuple):
    """Build a snapshot DataFrame from (day of May, ISBN, title) tuples."""
    records = (
        {"ingestion_date": may_date(d), "isbn": i, "book_title": t} for d, i, t in rows
    )
    return create_df(spark, with_ingestion_date_field(EXPORT), records)


def test_deduplication_keeps_latest_row_and_breaks_ties_nulls_last(spark):
    snapshots_df = snapshots(
        spark,
        (1, "a", "Old"),
        (2, "a", None),
        (1, "b", None),
        (1, "b", "Z"),
        (1, "", "Y"),
        (1, None, "X"),
    )
    cleaned_df = clean_books(snapshots_df, may_date(6)).select(
        "isbn", "title", "publisher"
    )
    assert_rows_equal(
        cleaned_df,
        [("a", None, "Unknown"), ("b", "Z", "Unknown"), (None, "X", "Unknown")],
    )


def test_history_tracks_changed_removed_and_readded_book(spark):
    snapshots_df = snapshots(
        spark,
        (1, "a", "A"),
        (3, "a", "A"),
        (4, "a", "B"),
        (5, None, "-"),
        (8, "a", "B"),
    )
    assert_rows_equal(
        history.build_change_feed(snapshots_df, may_date(8)).drop("isbn"),
        [
            (may_date(4), may_date(3), "changed", ["title"]),
            (may_date(5), may_date(4), "removed", []),
            (may_date(8), may_date(5), "added", []),
        ],
    )
    versions_df = history.build_version_history(snapshots_df, may_date(8))
    assert_rows_equal(
        versions_df.select("version_number", "title", "valid_from", "valid_to"),
        [
            (1, "A", may_date(1), may_date(4)),
            (2, "B", may_date(4), may_date(5)),
            (3, "B", may_date(8), None),
        ],
    )


def test_as_of_join_ignores_future_lookup_rows(spark):
    snapshots_df = snapshots(spark, *((day, "a", "A") for day in (1, 2, 3, 4)))
    lookup_rows = [
        {"isbn": "a", "publisher_country": country, "ingestion_date": may_date(day)}
        for day, country in ((2, "FR"), (4, None), (5, "GB"))
    ]
    enriched_df = history.with_origin_as_of(
        snapshots_df,
        create_df(spark, with_ingestion_date_field(LOOKUP), lookup_rows),
        may_date(6),
    )
    assert_rows_equal(
        enriched_df.select("ingestion_date", "publisher_country", "lookup_date"),
        [
            (may_date(1), "Unknown", None),
            (may_date(2), "FR", may_date(2)),
            (may_date(3), "FR", may_date(2)),
            (may_date(4), "Unknown", may_date(4)),
        ],
    )


def test_upsert_and_backfill_are_idempotent(spark, tmp_path):
    table = merging.get_book_table(spark, str(tmp_path / "books"))
    merging.rebuild(
        table,
        snapshots(spark, (2, "a", "A"), (2, "b", "B"), (2, None, "C")),
        may_date(6),
    )

    export_df = snapshots(spark, (6, "a", "A"), (6, None, None), (6, "d", "D")).drop(
        "ingestion_date"
    )
    merging.upsert_export(table, export_df, may_date(6))
    expected_actions = [
        ("a", "unchanged"),
        ("b", "retained"),
        (None, "updated"),
        ("d", "inserted"),
    ]
    assert_rows_equal(table.read().select("isbn", "action"), expected_actions)
    rows_after_upsert = collect_rows(table.read().drop("action"))
    merging.upsert_export(table, export_df, may_date(6))
    assert_rows_equal(table.read().drop("action"), rows_after_upsert)

    archive_df = snapshots(
        spark, (6, "a", "Same day"), (3, "b", "Newer"), (1, "e", "Only here")
    )
    merging.backfill(table, archive_df, may_date(6))
    backfilled_df = table.read().filter("origin = 'archive'").select("isbn", "title")
    assert_rows_equal(backfilled_df, [("b", "Newer"), ("e", "Only here")])
    rows_after_backfill = collect_rows(table.read())
    merging.backfill(table, archive_df, may_date(6))
    assert_rows_equal(table.read(), rows_after_backfill)
