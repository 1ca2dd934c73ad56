"""Removal of byte strings that occur more than once anywhere in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.kernels import byte_symbols, covered, row_runs
from playmart.llm.repeats import keyed, repeated_spans, span_bounds

WINDOW = 400
GRAM = 64


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(data), offsets


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every row of docs without its repeated strings.

    Texts are UTF-8 bytes. A byte goes when it lies in a string of `window`
    bytes that also starts anywhere else, in the same document or another;
    overlapping places count, and no string crosses documents. `kept` holds
    the remaining bytes, which may cut through a character; `n_spans` counts
    the removed stretches. NULL texts are empty. Repeated rows remove each
    other's strings.
    """
    docs = keyed(docs)
    spans = repeated_spans(docs, _bytes, window, min(GRAM, window), earlier_only=False, text_rows=True)

    def cut(batches):
        for batch in (b.slice(lo, hi - lo) for b in batches for lo, hi in row_runs(b.column(1), 1 << 22)):
            kept, sizes, removed, stretches = [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                sizes.append(len(text))
                if batch.column(2)[row].is_valid:
                    gone = covered(len(text), *span_bounds(batch.column(2), row))
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                    stretches.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                else:
                    kept.append(text)
                    stretches.append(0)
                removed.append(len(text) - len(kept[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, stretches)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # The spans grow with the documents, so they are never broadcast.
    return docs.join(spans.hint("merge"), "doc_key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Counts and digest of what is left of every document."""
    return remove_repeated_bytes(spark.read.parquet(f"{source}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
