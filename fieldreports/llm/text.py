"""Shared pieces of the text operators: table access, held-out folds and Arrow batches of bytes.

Operators that run Python receive texts as UTF-8 bytes.  On bytes, ``lower()`` changes only A-Z and
``split()`` cuts at the six ASCII white-space characters, which is how words are defined throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Stable fold of a row, 0 to ``folds`` - 1, from the CRC-32 of its id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def utf8(text_col: str = "text") -> Column:
    """The text as UTF-8 bytes, empty for null."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def byte_slices(texts: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a batch of byte strings into runs of about ``limit`` bytes, without copying.

    Yields (bytes of the run, offsets of its texts); a longer text is a run of its own.  Runs keep
    the memory of vectorized steps, which need several words for each byte, independent of the batch.
    """
    wide = pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:][: len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
        at = to
