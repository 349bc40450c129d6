"""What the operators share: words, the identity of a document, and adding columns to one."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of anything but ASCII white space, which is also what ``bytes.split`` gives.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Stands for a null ``doc_id`` in keys, so that such documents come last.
NULL_ID_SENTINEL = 2**63 - 1

Batches = Iterator[pa.RecordBatch]


def document_key() -> Column:
    """The column ``doc``: a key that orders like ``doc_id`` and survives null or repeated ids.

    Only rows that agree in both id and text share it.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(number.alias("id"), F.xxhash64("text").alias("digest")).alias("doc")


def extract_doc_id(key: str) -> Column:
    """The ``doc_id`` inside a document key."""
    return F.nullif(F.col(key)["id"], F.lit(NULL_ID_SENTINEL))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Each document's key, beside all its columns as ``row``, where no name can clash."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def with_fields(rows: DataFrame, added: Column, row: Column | None = None) -> DataFrame:
    """The columns of ``rows``, or the fields of its struct ``row``, and those of ``added``.

    An added field takes the place of a column of the same name, in whatever letter case.
    """
    packed = rows.select(
        (F.struct("*") if row is None else row).alias("row"), added.alias("added")
    )
    columns = {
        name.lower(): F.col(part.name)[name].alias(name)
        for part in packed.schema
        for name in part.dataType.names
    }
    return packed.select(*columns.values())


def per_text(function: Callable[[str], object], result: str) -> Callable[..., Column]:
    """``function`` as a column function of the type ``result``. It sees null as ``''``."""
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    def over_batch(texts: pa.Array) -> pa.Array:
        parts = (
            texts[part].fill_null("").to_pylist()
            for part in iter_batch_slices(texts, 2**20)
        )
        results = pa.concat_arrays(
            [pa.array(map(function, part), arrow_kind) for part in parts]
        )
        release_memory()
        return results

    return F.arrow_udf(over_batch, kind)


def release_memory() -> None:
    """Hand freed memory back to the system. An idle Python worker otherwise keeps its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_batch_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, to bound working memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    cuts = (np.flatnonzero(np.diff(starts // size)) + 1).tolist()
    return (slice(start, end) for start, end in pairwise([0, *cuts, len(texts)]))


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for integers this is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
