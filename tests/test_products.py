"""Tests for product job and export edge cases not covered by the shared test tables."""

from shelfline.curated.exports import FOLDER_MAPPING_DIR, export_partitioned_csv
from shelfline.products.prices import find_missing_decimal_separators
from shelfline.schemas import PRODUCT, text_schema
from tests.support import assert_rows_equal, create_df, may_date


def test_detects_missing_separator_for_one_or_two_decimal_places(spark):
    product = {
        "product_page_url": "u",
        "price_incl_tax_gbp": 12.5,
        "ingestion_date": may_date(1),
    }
    products_df = create_df(
        spark, PRODUCT, [product | {"price_gbp": p} for p in (12.5, 40, 125, 1250)]
    )
    result_df = find_missing_decimal_separators(products_df).select(
        "price_gbp", "likely_price_gbp"
    )
    assert_rows_equal(result_df, [(125, 12.5), (1250, 12.5)])


def test_export_keeps_valid_partition_names_and_records_aliases_for_overlong_ones(
    spark, tmp_path
):
    valid_names = ["書" * 67, "x" * 239]
    overlong_names = ["y" * 240, "%" * 80]
    rows = [{"title": "t", "category": name} for name in valid_names + overlong_names]
    output_dir = tmp_path / "export"
    products_df = create_df(spark, text_schema("title", "category"), rows)
    exported_df = export_partitioned_csv(products_df, str(output_dir), ["category"])
    assert_rows_equal(
        exported_df, [("t", name, name) for name in valid_names + overlong_names]
    )
    folder_aliases = dict(
        spark.read.parquet(f"{output_dir}/{FOLDER_MAPPING_DIR}")
        .select("name", "folder")
        .collect()
    )
    assert set(folder_aliases) == set(overlong_names)
    folders = {
        path.name.partition("=")[2] for path in output_dir.glob("category_folder=*")
    }
    assert folders == {*valid_names, *folder_aliases.values()}
