"""Compare mojibake repair with Python's built-in codecs."""

from shelfline.products.queries import misdecoded_text_repair
from tests.support import assert_rows_equal, read_table_rows


def repaired(text: str | None) -> str | None:
    try:
        return text and text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def test_repairs_only_misdecoded_titles_and_descriptions(spark, data_dir, tmp_path):
    expected = []
    for row in read_table_rows(data_dir, "bronze_web"):
        repaired_fields = {
            name: repaired(row[name]) for name in ("title", "description")
        }
        changed = any(row[name] != text for name, text in repaired_fields.items())
        expected.append((*(row | repaired_fields).values(), changed))
    assert_rows_equal(
        misdecoded_text_repair(spark, data_dir, str(tmp_path / "repaired")), expected
    )
    expected_partitions = {f"ingestion_date={row[-2]}" for row in expected}
    assert {
        path.name for path in tmp_path.glob("repaired/ingestion_date=*")
    } == expected_partitions
