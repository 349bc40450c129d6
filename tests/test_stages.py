"""Stage and end-to-end pipeline tests, using files and a database built without shelfline."""

import csv
import os
import sqlite3
import time
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.books.sql import BOOKS_WITH_PUBLISHERS
from shelfline.cli import main
from shelfline.curated.sql import curated_books_sql, curated_products_sql
from shelfline.curated.tables import BOOKS_TABLE, WEB_TABLE, read_curated
from shelfline.errors import FaultyInputError
from shelfline.plans import transform as transform_stage
from shelfline.plans.daily import Lake, run_daily, count_stored_rows
from shelfline.plans.extract import Sources, extract, extract_export, extract_web
from shelfline.plans.progress import RunInProgressError, RunLog
from shelfline.plans.publish import Store, audit, publish, list_published_partitions
from shelfline.plans.retention import expire
from shelfline.plans.transform import transform
from shelfline.schemas import EXPORT_HEADERS, PRODUCT
from shelfline.sources.database import open_database
from shelfline.sources.snapshots import (
    BOOKS_CSV,
    BOOKS_SQL,
    BOOKS_WEB,
    read_all_columns,
)
from shelfline.sources.tables import INPUT_TABLES, load_table
from shelfline.web.fetch import stored_pages
from tests.brute_force import StoredWeb
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    may_date,
    collect_rows,
    read_table_rows,
)

TODAY = may_date(6)


@pytest.fixture
def sources(spark, odd_dir, tmp_path) -> Sources:
    with open(tmp_path / "export.csv", "w", encoding="utf-8", newline="") as file:
        rows = (book.values() for book in read_table_rows(odd_dir, "source_books"))
        csv.writer(file).writerows([EXPORT_HEADERS, *rows])
    with closing(sqlite3.connect(tmp_path / "source.db")) as connection, connection:
        for table in ("books_metadata", "publisher_metadata"):
            columns = INPUT_TABLES[table].names
            connection.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            insert_sql = f"INSERT INTO {table} VALUES (:{', :'.join(columns)})"
            connection.executemany(insert_sql, read_table_rows(odd_dir, table))
    return Sources(
        str(tmp_path / "export.csv"),
        open_database(str(tmp_path / "source.db")),
        load_table(spark, odd_dir, "catalog_sites"),
        stored_pages(load_table(spark, odd_dir, "web_pages")),
    )


@pytest.fixture
def lake(spark, odd_dir, tmp_path) -> Lake:
    """Create a data lake whose bronze layer is seeded with historical snapshots."""
    lake = Lake(
        str(tmp_path / "bronze"),
        str(tmp_path / "silver"),
        Store(str(tmp_path / "store")),
    )
    BOOKS_CSV.write_days(load_table(spark, odd_dir, "bronze_books"), lake.bronze)
    BOOKS_SQL.write_days(load_table(spark, odd_dir, "bronze_lookup"), lake.bronze)
    BOOKS_WEB.write_days(load_table(spark, odd_dir, "bronze_web"), lake.bronze)
    return lake


@pytest.fixture
def log(spark, tmp_path) -> RunLog:
    return RunLog(spark, str(tmp_path / "runs"), retry_delay_seconds=0)


def expected_scraped_products(data_dir: str) -> pa.Table:
    rows = [
        dict(zip(PRODUCT.names, (*row, TODAY)))
        for row in StoredWeb(data_dir).products()
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(PRODUCT))


def assert_published_after_daily_run(spark, data_dir: str, store: Store) -> None:
    def with_today_snapshot(history_table: str, today_sql: str) -> str:
        return f"(FROM {history_table} WHERE ingestion_date <> DATE '{TODAY}' UNION ALL {today_sql})"

    books_sql = with_today_snapshot(
        "bronze_books", f"SELECT *, DATE '{TODAY}' FROM source_books"
    )
    lookup_sql = with_today_snapshot(
        "bronze_lookup", f"SELECT *, DATE '{TODAY}' FROM ({BOOKS_WITH_PUBLISHERS})"
    )
    products_sql = curated_products_sql(
        with_today_snapshot("bronze_web", "FROM scraped")
    )
    published_books = read_curated(spark, store.root, BOOKS_TABLE)
    published_products = read_curated(spark, store.root, WEB_TABLE)
    assert_matches_sql(
        published_books, data_dir, curated_books_sql(books_sql, lookup_sql)
    )
    assert_matches_sql(
        published_products,
        data_dir,
        products_sql,
        scraped=expected_scraped_products(data_dir),
    )


def test_daily_run_is_idempotent(spark, odd_dir, sources, lake, log):
    for _ in range(2):
        run_daily(log, sources, lake, TODAY)
        assert_published_after_daily_run(spark, odd_dir, lake.store)
    assert not spark.read.parquet(f"{lake.bronze}/scrape_faults").isEmpty()


def test_failed_run_resumes_without_repeating_extract(
    spark, odd_dir, sources, lake, log, monkeypatch
):
    def failing_transform(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(transform_stage, "transform_web", failing_transform)
        run_daily(replace(log, retries=0), sources, lake, TODAY)
    assert log.finished_stages(TODAY) == ["extract"]
    assert os.listdir(lake.silver) == [BOOKS_TABLE]
    assert not os.path.exists(lake.store.address)

    run_daily(log, replace(sources, export="/no/such/export.csv"), lake, TODAY)
    assert_published_after_daily_run(spark, odd_dir, lake.store)
    expected_count_row = (
        "books_csv",
        TODAY,
        len(read_table_rows(odd_dir, "source_books")),
    )
    assert expected_count_row in collect_rows(count_stored_rows(spark, lake))


def test_initial_load_from_cli(spark, odd_dir, sources, tmp_path):
    dir_args = [
        f"--{name}={tmp_path / name}" for name in ("bronze", "silver", "store", "runs")
    ]
    input_args = [
        f"--sites={odd_dir}/catalog_sites.parquet",
        f"--pages={odd_dir}/web_pages.parquet",
    ]
    input_args += [f"--export={sources.export}", f"--database={tmp_path / 'new.db'}"]
    main(
        [
            "run",
            "--first",
            f"--run-date={TODAY}",
            "--retries=0",
            *dir_args,
            *input_args,
        ],
        spark,
    )

    seeded_lookup_sql = f"""(SELECT isbn, 'Unknown' AS publisher_country, 'EN' AS language,
                  DATE '{TODAY}' AS ingestion_date FROM source_books WHERE publisher <> '')"""
    books_sql = curated_books_sql(
        f"(SELECT *, DATE '{TODAY}' AS ingestion_date FROM source_books)",
        seeded_lookup_sql,
    )
    root = f"{tmp_path}/store/lakehouse/curated"
    assert_matches_sql(read_curated(spark, root, BOOKS_TABLE), odd_dir, books_sql)
    products = read_curated(spark, root, WEB_TABLE)
    scraped = expected_scraped_products(odd_dir)
    assert_matches_sql(
        products, odd_dir, curated_products_sql("scraped"), scraped=scraped
    )


def test_extract_fails_on_unreadable_source(spark, sources, tmp_path):
    invalid_sources = replace(
        sources, database=open_database(str(tmp_path / "absent.db"))
    )
    with pytest.raises(FileNotFoundError, match="absent.db"):
        extract(spark, invalid_sources, str(tmp_path / "bronze"), TODAY)


def test_export_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Publisher,Shelf,ISBN\nPine,B2,007\n")
    extract_export(spark, str(tmp_path / "export.csv"), str(tmp_path), TODAY)
    expected = ("007", None, None, None, "Pine", None, None, None, TODAY)
    assert_rows_equal(BOOKS_CSV.read(spark, str(tmp_path)), [expected])


@pytest.mark.parametrize(
    "content", ["ISBN,Publisher\n1,Pine,surplus\n", "Name\nPine\n", ""]
)
def test_malformed_export_does_not_overwrite_existing_snapshot(
    spark, sources, tmp_path, content
):
    bronze = str(tmp_path / "bronze")
    extract_export(spark, sources.export, bronze, TODAY)
    original_rows = collect_rows(BOOKS_CSV.read(spark, bronze))
    Path(sources.export).write_text(content)
    with pytest.raises(Exception, match="too many fields|lacks ISBN|No CSV header"):
        extract_export(spark, sources.export, bronze, TODAY)
    assert_rows_equal(BOOKS_CSV.read(spark, bronze), original_rows)


def test_strict_scrape_commits_no_snapshot_on_error(sources, tmp_path):
    with pytest.raises(FaultyInputError, match="could not be scraped"):
        extract_web(
            sources.sites, sources.web, str(tmp_path / "bronze"), TODAY, strict=True
        )
    assert os.listdir(tmp_path / "bronze") == ["scrape_faults"]


def test_transform_writes_nothing_if_bronze_dir_is_missing(spark, odd_dir, tmp_path):
    BOOKS_WEB.write_days(load_table(spark, odd_dir, "bronze_web"), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="books_csv.*books_sql"):
        transform(spark, str(tmp_path), str(tmp_path / "silver"), TODAY)
    assert not (tmp_path / "silver").exists()


def test_republish_drops_stale_partitions_and_keeps_unrelated_objects(
    spark, odd_dir, lake
):
    transform(spark, lake.bronze, lake.silver, TODAY)
    publish(spark, lake.silver, lake.store)
    Path(lake.store.root, "notes.txt").write_text("not ours")
    BOOKS_WEB.write_day(
        load_table(spark, odd_dir, "bronze_web").limit(0), lake.bronze, may_date(1)
    )
    transform(spark, lake.bronze, lake.silver, TODAY)
    publish(spark, lake.silver, lake.store)

    partitions = {
        row.folder for row in list_published_partitions(spark, lake.store).collect()
    }
    store_dir = Path(lake.store.address)
    assert partitions == {
        str(path.relative_to(store_dir)) for path in store_dir.rglob("ingestion_date=*")
    }
    assert (
        "lakehouse/curated/web_catalog_curated/ingestion_date=2026-05-02" in partitions
    )
    assert (
        "lakehouse/curated/web_catalog_curated/ingestion_date=2026-05-01"
        not in partitions
    )
    assert Path(lake.store.root, "notes.txt").exists()


def test_failed_transform_preserves_previous_table(spark, lake):
    transform(spark, lake.bronze, lake.silver, TODAY)
    original_rows = collect_rows(read_curated(spark, lake.silver, WEB_TABLE))
    # Inject a synthetic, deliberately truncated JSON record.
    Path(BOOKS_WEB.day_folder(lake.bronze, may_date(1)), "cut.json").write_text(
        '{"title": "cut o'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        transform(spark, lake.bronze, lake.silver, TODAY)
    assert_rows_equal(read_curated(spark, lake.silver, WEB_TABLE), original_rows)


def test_failed_publish_preserves_previous_table(spark, lake):
    transform(spark, lake.bronze, lake.silver, TODAY)
    publish(spark, lake.silver, lake.store)
    original_rows = collect_rows(read_curated(spark, lake.store.root, BOOKS_TABLE))
    next(Path(lake.silver, BOOKS_TABLE).rglob("*.parquet")).write_text("made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish(spark, lake.silver, lake.store)
    assert_rows_equal(read_curated(spark, lake.store.root, BOOKS_TABLE), original_rows)


def test_audit_counts_missing_stale_and_duplicate_rows(spark, lake):
    def get_audit_totals() -> tuple:
        report = audit(spark, lake.silver, lake.store).where(
            f"table_name = '{BOOKS_TABLE}'"
        )
        return tuple(
            report.groupBy().sum("missing_rows", "stale_rows", "doubled_rows").first()
        )

    transform(spark, lake.bronze, lake.silver, TODAY)
    books = read_curated(spark, lake.silver, BOOKS_TABLE)
    assert get_audit_totals() == (books.count(), 0, 0)
    publish(spark, lake.silver, lake.store)
    command = ["audit", f"--silver={lake.silver}", f"--store={lake.store.address}"]
    main(command, spark)
    extra_rows = books.limit(2).union(books.limit(3).replace("csv_sql", "older"))
    writer = extra_rows.write.mode("append").partitionBy("ingestion_date")
    writer.parquet(f"{lake.store.root}/{BOOKS_TABLE}")
    assert get_audit_totals() == (0, 3, 2)
    with pytest.raises(SystemExit, match="differ from silver"):
        main(command, spark)


def test_retention_keeps_latest_rows_per_isbn_even_if_interrupted(
    spark, lake, power_cut
):
    original_snapshots = [
        (source, source.read(spark, lake.bronze).collect())
        for source in (BOOKS_CSV, BOOKS_SQL)
    ]
    cutoff_date = max(BOOKS_CSV.days(spark, lake.bronze))
    latest_files = sorted(
        Path(BOOKS_CSV.day_folder(lake.bronze, cutoff_date)).iterdir()
    )
    with power_cut(after_moves=0):
        expire(spark, lake.bronze, cutoff_date, days=0)
    main(
        [
            "expire",
            f"--bronze={lake.bronze}",
            f"--run-date={cutoff_date}",
            "--keep-days=0",
        ],
        spark,
    )
    for source, rows in original_snapshots:
        latest_date_by_isbn = {
            row.isbn: row[-1] for row in sorted(rows, key=lambda row: row[-1])
        }
        retained_rows = [
            row
            for row in rows
            if row[-1] >= min(cutoff_date, latest_date_by_isbn[row.isbn])
        ]
        assert len(retained_rows) < len(rows)
        assert_rows_equal(source.read(spark, lake.bronze), retained_rows)
    assert all(file.exists() for file in latest_files)


def test_extra_export_columns_are_preserved_until_rerun_omits_them(spark, tmp_path):
    def extract_and_read(content: str):
        (tmp_path / "export.csv").write_text(content)
        extract_export(spark, str(tmp_path / "export.csv"), str(tmp_path), TODAY)
        snapshot = read_all_columns(spark, str(tmp_path))
        return snapshot.select("isbn", "extra_headers", "extra_values")

    with_extra_columns = extract_and_read(
        'isbn,ISBN,"Shelf, row",ingestion_date\nx,007, B2,2001-01-01\n,8\n'
    )
    assert_rows_equal(
        with_extra_columns,
        [("007", ["Shelf, row", "isbn"], [" B2", "x"]), ("8", [], [])],
    )
    assert_rows_equal(extract_and_read("ISBN\n9\n"), [("9", [], [])])


def test_fields_missing_from_all_snapshots_get_defaults_only_with_fill_absent(
    spark, tmp_path
):
    bronze = str(tmp_path / "bronze")
    silver = str(tmp_path / "silver")
    for day, line in {
        may_date(1): '{"title": "A"}',
        may_date(2): '{"title": "B", "upc": null}',
    }.items():
        os.makedirs(BOOKS_WEB.day_folder(bronze, day))
        Path(BOOKS_WEB.day_folder(bronze, day), "part.json").write_text(line)
    for fill_absent, fill_values in {False: (None, None), True: ("", 0)}.items():
        transform_stage.transform_web(spark, bronze, silver, fill_absent)
        products = read_curated(spark, silver, WEB_TABLE)
        actual = products.select(
            "title", "ingestion_date", "upc", "category", "num_reviews"
        )
        assert_rows_equal(
            actual,
            [
                ("A", may_date(1), None, *fill_values),
                ("B", may_date(2), None, *fill_values),
            ],
        )


def test_partially_written_silver_table_is_not_published(spark, lake, power_cut):
    transform(spark, lake.bronze, lake.silver, TODAY)
    with power_cut(after_moves=1):
        transform_stage.transform_web(spark, lake.bronze, lake.silver)
    with pytest.raises(FileNotFoundError, match=WEB_TABLE):
        publish(spark, lake.silver, lake.store)
    assert not os.path.exists(lake.store.address)


def test_store_paths_are_normalized_and_validated(spark, tmp_path):
    assert Store("s3a://", "lake", "/a/b/").root == "s3a://lake/a/b"
    with pytest.raises(ValueError):
        Store("s3a://", "lake", "../other")
    with pytest.raises(ValueError, match="onto itself"):
        publish(spark, f"file:{tmp_path}/lakehouse/curated/", Store(str(tmp_path)))


def test_run_aborts_after_three_failed_stage_attempts(log):
    calls = []

    def failing_stage():
        calls.append("failing")
        raise OSError("still down")

    with pytest.raises(OSError):
        log.run(
            TODAY, {"failing": failing_stage, "later": lambda: calls.append("later")}
        )
    assert calls == ["failing"] * 3


def test_active_run_renews_lease_and_blocks_concurrent_runs(log):
    short_lease_log = replace(log, retries=0, lease_seconds=1)

    def slow_stage():
        time.sleep(1.5)
        with pytest.raises(RunInProgressError):
            short_lease_log.run(may_date(7), {"stage": lambda: None})

    short_lease_log.run(TODAY, {"stage": slow_stage})
    short_lease_log.run(may_date(7), {"stage": lambda: None})
    assert short_lease_log.finished_stages(may_date(7)) == ["stage"]


def test_lease_of_killed_run_expires(log):
    lease = Path(log.folder, "leases", "killed")
    lease.parent.mkdir(parents=True)
    lease.touch()
    with pytest.raises(RunInProgressError, match="killed"):
        log.run(TODAY, {})
    os.utime(lease, (0, time.time() - log.lease_seconds - 5))
    log.run(TODAY, {})
