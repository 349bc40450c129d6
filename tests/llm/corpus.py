"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.documents import WORD_PATTERN
from shelfline.llm.tables import CORPUS_TABLES

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """doc row added first root line place removed lines size start stream block count words
    weight shingle item fingerprint score n_words host page message parent head share
    label_rows given _salt _key contaminated lang_pred N_TOKENS""".split()


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema; omitted trailing columns are null."""
    columns = CORPUS_TABLES[name]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return table(spark, "documents", enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names the operators also use, and one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def prose(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = prose((seed, index), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = prose("long", 60_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a", None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c\n", None, None, 7),
    (4, "One", "en", "b", 3),
    (5, prose(5, 30) + "\n\n" + prose(6, 30), "en", "a"),
    (5, prose(5, 30) + "\n\n" + prose(6, 30), "en", "a"),
    (5, prose(7, 25), "fr", "b"),
    (None, prose(7, 25), "fr", None),
    (None, None),
    (6, LONG_TEXT, "en", "b"),
    (7, "x" * 200_000, "de", "é"),
    (8, "Ünï\N{NO-BREAK SPACE}code \U0001f600 日本語 \0 12 <#> İ\r\nend", "de", "Z"),
    (-9, "12 34 !?", "en", "a"),
]
