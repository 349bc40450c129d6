"""Tests for the CLI commands via the entry point. The stage tests cover the full pipeline run."""

import pytest

from shelfline.cli import main, discover_queries
from shelfline.curated.tables import BOOKS_TABLE, WEB_TABLE, read_curated
from tests.support import assert_rows_equal, may_date

FLAT_FILES = {
    "books_csv/books 2026-05-01.csv": "Book-Title,ISBN\r\nOld,007\r\nGone,8\r\ntoo,many,fields\r\n",
    "books_csv/books 2026-05-02.csv": "ISBN,Book-Title,ingestion_date\n007,New,2026-05-02\n",
    "books_sql/db_2026-05-01.csv": "isbn,publisher,publisher_country,language\n007,Pine,NA,EN\n",
    "books_web/web_2026-05-02.jsonl": '{"title": "Sparse", "price_gbp": 4}\n',
}


def test_adopt_transform_publish_and_stream_commands_process_flat_files(
    spark, tmp_path
):
    for name, content in FLAT_FILES.items():
        (tmp_path / "flat" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "flat" / name).write_bytes(content.encode())

    def run_cli(command: str, **path_options: str) -> None:
        path_args = [
            f"--{option}={tmp_path / folder}" for option, folder in path_options.items()
        ]
        main([*command.split(), *path_args], spark)

    run_cli("adopt", files="flat", bronze="bronze")
    run_cli("transform", bronze="bronze", silver="silver")
    run_cli("publish --bucket=b --prefix=p", silver="silver", store="store")
    run_cli(
        "stream books-curated",
        input="bronze",
        table=f"live/{BOOKS_TABLE}",
        checkpoint="c1",
    )
    run_cli(
        "stream web-curated", input="bronze", table=f"live/{WEB_TABLE}", checkpoint="c2"
    )

    for root in (f"{tmp_path}/store/b/p", f"{tmp_path}/live"):
        books_df = read_curated(spark, root, BOOKS_TABLE)
        assert_rows_equal(
            books_df.select("isbn", "title", "publisher_country", "ingestion_date"),
            [("007", "New", "NA", may_date(2)), ("8", "Gone", "Unknown", may_date(1))],
        )
        products_df = read_curated(spark, root, WEB_TABLE)
        sparse_df = products_df.select("title", "price_gbp", "upc", "num_reviews")
        assert_rows_equal(sparse_df, [("Sparse", 4, "", 0)])
    assert spark.read.parquet(f"{tmp_path}/bronze/set_aside/books_csv").count() == 1


def test_query_command_writes_result_to_output_path(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "out")
    options = [f"--data={odd_dir}", f"--output={output_path}", "--run-date=1990-01-01"]
    main(["query", "clean_books", *options], spark)
    assert spark.read.parquet(output_path).selectExpr("max(year)").first()[0] <= 1991


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
