"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from shelfline.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, add_conflicting_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Documents with nulls, empty and long texts, duplicate rows and IDs, and conflicting columns."""
    return add_conflicting_columns(table(spark, "documents", EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return table(spark, "documents", [])


@pytest.fixture
def nothing_is_small(spark, hot_keys) -> Iterator[None]:
    """Disable broadcasting so that small tables use the same shuffle and salted joins as large ones."""
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
