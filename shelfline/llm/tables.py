"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_TABLES = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "long", "text": "string"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}


def load_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name.parquet`` from ``data_dir``, selecting and casting its declared columns."""
    columns = [
        F.col(column).cast(data_type)
        for column, data_type in CORPUS_TABLES[name].items()
    ]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
