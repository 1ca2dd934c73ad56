"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.kernels import WHITESPACE, byte_symbols, covered, span_hashes, word_spans
from playmart.llm.repeats import keyed, repeated_spans, span_bounds

WINDOW = 50
GRAM = 10


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, words = word_spans(data, offsets, WHITESPACE)
    return span_hashes(byte_symbols(data), starts, ends), words


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every row of docs without its repeated passages.

    Words are separated by white space and compared unchanged. A word goes
    when it lies in a window of `window` words that also starts in a document
    with a smaller doc_id; windows are those of the input, whatever is removed
    elsewhere. `kept` joins the other words by one blank. NULL and empty texts
    have no words; rows with equal ids never remove each other's words; a NULL
    id counts as the smallest.
    """
    docs = keyed(docs)
    spans = repeated_spans(docs, _words, window, min(GRAM, window), earlier_only=True)

    def cut(batches):
        for batch in batches:
            kept, sizes, removed = [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                words = text.split()
                gone = covered(len(words), *span_bounds(batch.column(2), row)) if batch.column(2)[row].is_valid else None
                sizes.append(len(words))
                removed.append(0 if gone is None else int(gone.sum()))
                kept.append(b" ".join(words if gone is None else compress(words, (~gone).tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    # The spans grow with the documents, so they are never broadcast.
    return docs.join(spans.hint("merge"), "doc_key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_words(spark: SparkSession, source: str) -> DataFrame:
    """Counts and digest of what is left of every document."""
    return remove_repeated_words(spark.read.parquet(f"{source}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
