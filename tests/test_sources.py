"""Test that sources round-trip data unchanged and reject malformed input."""

import gzip
import random
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from shelfline.operators.conform import empty_as_null
from shelfline.schemas import DATE, INGESTION_DATE, LONG, TEXT, schema_of, text_schema
from shelfline.sources.csv_files import read_csv, read_external_csv, write_csv
from shelfline.sources.database import JdbcDatabase, SqliteDatabase, open_database
from shelfline.sources.snapshots import BOOKS_CSV, BOOKS_SQL, BOOKS_WEB
from shelfline.sources.tables import load_table
from shelfline.sources.updatable import UpdatableTable
from tests.support import assert_rows_equal, create_df, may_date, get_physical_plan

STOCK_SCHEMA = schema_of(key=TEXT, count=LONG, day=DATE)


def stock(spark, *rows):
    return create_df(
        spark, STOCK_SCHEMA, [dict(zip(STOCK_SCHEMA.names, row)) for row in rows]
    )


def test_csv_round_trip_preserves_text_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rng = random.Random(1)
    tokens = [*'",\n\r\\ \t\0a#é📘', "\r\n", "\\N", "null"]

    def random_value():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    schema = text_schema("a", "b", "c")
    df = create_df(
        spark,
        schema,
        [{name: random_value() for name in schema.names} for _ in range(5_000)],
    )
    write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), schema), df)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_external_csv_preserves_text_and_pads_short_records(spark, tmp_path, ending):
    file = tmp_path / "my export 100%.csv"
    lines = ["A,B", '007," x\r\ny\n"""', "N/A", "", '"",2000', '"1,2"']
    file.write_bytes(ending.join(lines).encode("utf-8-sig"))
    expected = [("007", ' x\r\ny\n"'), ("N/A", None), (None, "2000"), ("1,2", None)]
    assert_rows_equal(read_external_csv(spark, str(file)).select("A", "B"), expected)


def test_external_csv_supports_gzip(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(b"A,B\r\n1,2\r\n"))
    assert_rows_equal(read_external_csv(spark, str(tmp_path)), [("1", "2")])


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("record", ["1,2,", '1,"2",3', '5" disk,8" disk,x'])
def test_external_csv_rejects_extra_fields_despite_column_pruning(
    spark, tmp_path, multi_line, record
):
    (tmp_path / "export.csv").write_text(f"A,B\n1,2\n{record}\n")
    with pytest.raises(Exception, match="too many fields"):
        read_external_csv(spark, str(tmp_path), multi_line).select("A").collect()


def test_snapshots_round_trip(spark, odd_dir, tmp_path):
    books, products = (
        load_table(spark, odd_dir, name) for name in ("bronze_books", "bronze_web")
    )
    BOOKS_CSV.write_days(books, str(tmp_path))
    BOOKS_WEB.write_days(products, str(tmp_path))
    assert_rows_equal(BOOKS_CSV.read(spark, str(tmp_path)), empty_as_null(books))
    assert_rows_equal(BOOKS_WEB.read(spark, str(tmp_path)), products)
    assert (
        next(tmp_path.glob("books_csv/*/*.csv"))
        .read_text()
        .startswith("ISBN,Book-Title,")
    )
    assert '"title":null' in next(tmp_path.glob("books_web/*/*.json")).read_text()


def test_reads_mixed_compressed_and_uncompressed_snapshots(spark, odd_dir, tmp_path):
    books, products = (
        load_table(spark, odd_dir, name) for name in ("bronze_books", "bronze_web")
    )
    for source, df in ((BOOKS_CSV, empty_as_null(books)), (BOOKS_WEB, products)):
        source.write_days(
            df.filter(F.col(INGESTION_DATE) != may_date(2)), str(tmp_path), "snappy"
        )
        source.write_days(
            df.filter(F.col(INGESTION_DATE) == may_date(2)), str(tmp_path)
        )
        assert list(tmp_path.glob(f"{source.name}/*/*.snappy"))
        assert_rows_equal(source.read(spark, str(tmp_path)), df)


def test_rerun_overwrites_only_its_partition_even_with_empty_input(
    spark, odd_dir, tmp_path
):
    products = load_table(spark, odd_dir, "bronze_web")
    bronze = str(tmp_path)
    BOOKS_WEB.write_days(products, bronze)
    BOOKS_WEB.write_day(products.limit(0), bronze, may_date(1))
    BOOKS_WEB.write_day(products, bronze, may_date(2))
    expected = products.filter(F.col(INGESTION_DATE) > may_date(2)).union(
        products.withColumn(INGESTION_DATE, F.lit(may_date(2)))
    )
    assert_rows_equal(BOOKS_WEB.read(spark, bronze), expected)


def test_rejects_snapshot_with_mismatched_header(spark, tmp_path):
    partition_dir = tmp_path / "books_sql" / "ingestion_date=2026-05-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text(
        "publisher,isbn,publisher_country,language\nPine,1,FR,FR\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        BOOKS_SQL.read(spark, str(tmp_path)).collect()


def test_sqlite_round_trip_with_multiple_partitions(spark, odd_dir, tmp_path):
    database = SqliteDatabase(
        tmp_path / "new folder" / "books.db", rows_per_task=10, batch_rows=4
    )
    books = load_table(spark, odd_dir, "books_metadata")
    database.replace(books.limit(1), "books")
    database.replace(books.repartition(6), "books")
    actual = database.read(spark, "books", books.columns)
    assert actual.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(actual, books)


def test_failed_sqlite_write_leaves_table_unchanged(spark, tmp_path):
    database = SqliteDatabase(tmp_path / "books.db")
    database.replace(spark.sql("SELECT 'kept' AS isbn"), "books")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stop'), string(id)) AS isbn"
    )
    with pytest.raises(Exception, match="stop"):
        database.replace(failing_df, "books")
    assert_rows_equal(database.read(spark, "books", ["isbn"]), [("kept",)])
    with closing(sqlite3.connect(database.path)) as connection:
        assert connection.execute("SELECT name FROM sqlite_master").fetchall() == [
            ("books",)
        ]


def test_external_sqlite_integers_are_read_as_strings(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "books.db")) as connection:
        connection.executescript(
            "CREATE TABLE t (isbn INTEGER); INSERT INTO t VALUES (7), (NULL)"
        )
    database = open_database(str(tmp_path / "books.db"))
    assert_rows_equal(database.read(spark, "t", ["isbn"]), [("7",), (None,)])
    with pytest.raises(Exception, match="no such column"):
        database.read(spark, "t", ["publisher"]).collect()


def test_jdbc_read_uses_multiple_partitions(spark, odd_dir, tmp_path):
    # Derby ships with Spark and runs embedded in its JVM, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = open_database("jdbc:derby:memory:books;create=true")
    assert isinstance(database, JdbcDatabase)
    books = load_table(spark, odd_dir, "books_metadata")
    database.replace(books.limit(1), "books")
    database.replace(books.repartition(3), "books")
    actual = database.read(spark, "books", books.columns)
    assert actual.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(actual, books)


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = UpdatableTable(
        spark, str(tmp_path / "stock"), STOCK_SCHEMA, "day", fixed_partitions=True
    )
    table.upsert(
        stock(
            spark, ("a", 1, may_date(1)), ("b", 1, may_date(2)), (None, 1, may_date(2))
        ),
        ["key"],
    )
    unaffected_files = sorted(tmp_path.glob("stock/day=2026-05-01/*"))
    table.upsert(stock(spark, (None, 2, may_date(2)), ("c", 2, may_date(3))), ["key"])
    expected = [
        ("a", 1, may_date(1)),
        ("b", 1, may_date(2)),
        (None, 2, may_date(2)),
        ("c", 2, may_date(3)),
    ]
    assert_rows_equal(table.read(), expected)
    assert sorted(tmp_path.glob("stock/day=2026-05-01/*")) == unaffected_files


@pytest.mark.parametrize("fixed_partitions", [False, True])
@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_upsert_recovers_without_data_loss(
    spark, tmp_path, power_cut, fixed_partitions, moves
):
    table = UpdatableTable(
        spark, f"file:{tmp_path}/stock", STOCK_SCHEMA, "day", fixed_partitions
    )
    existing_rows = [("a", 1, may_date(1)), ("b", 1, may_date(2))]
    new_rows = [("c", 2, may_date(1)), ("d", 2, may_date(2))]
    table.write(stock(spark, *existing_rows))
    with power_cut(after_moves=moves):
        table.upsert(stock(spark, *new_rows), ["key"])
    table.upsert(stock(spark, *new_rows), ["key"])
    assert_rows_equal(table.read(), existing_rows + new_rows)


def test_external_csv_directory_supports_mixed_line_endings_and_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b'A,B\n1,"x\r\ny"\n')
    (tmp_path / "b [2].csv").write_bytes(b'A,B\r\n2,"x\ny"\r\n')
    (tmp_path / "c.csv").write_bytes(b"C,A\r\nz,3")
    (tmp_path / "d.csv").write_bytes(b"")
    expected = [("1", "x\r\ny", None), ("2", "x\ny", None), ("3", None, "z")]
    assert_rows_equal(read_external_csv(spark, str(tmp_path)), expected)


def test_jdbc_key_ranges_are_pushed_down_and_cover_all_keys(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    options = {
        "pushDownPredicate": "true",
        "createTableColumnTypes": "isbn VARCHAR(20)",
    }
    database = open_database(
        "jdbc:derby:memory:ranges;create=true", connections=6, **options
    )
    isbns = ["", " 1", "0", "333333", "5", "7", "9781", "9784", "9789", "X"]
    database.replace(spark.createDataFrame(zip(isbns), "isbn string"), "books")
    actual = database.read(spark, "books", ["isbn"])
    assert actual.select(F.spark_partition_id()).distinct().count() == 6
    assert "*GreaterThanOrEqual(isbn" in get_physical_plan(actual)
    assert_rows_equal(actual, zip(isbns))
