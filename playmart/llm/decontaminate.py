"""Benchmark passages inside documents, found by winnowing.

Of every WINDOW consecutive words, the smallest hash of the GRAM-word grams
inside is the fingerprint. Two texts that share the window share it, so a
document window whose fingerprint no benchmark window has cannot be a hit. The
benchmark's fingerprints travel in a filter of fixed size; the windows that
pass it are joined with the benchmark's windows word for word (by 64-bit
hash), which settles every hit, and hits of one document merge into covered
words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.kernels import (
    NOT_ALPHANUMERIC,
    byte_symbols,
    lower_ascii,
    span_hashes,
    text_slices,
    winnowed,
    word_spans,
)
from playmart.llm.scratch import membership_filter, perhaps_in, written

WINDOW = 10
GRAM = 6


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, words = word_spans(data, offsets, NOT_ALPHANUMERIC)
    return span_hashes(byte_symbols(data), starts, ends), words


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, width, print, window) of all items; a short item is one window."""

    def cut(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                words, at = _word_hashes(data, offsets)
                sizes = np.minimum(np.diff(at), window)
                for width in np.unique(sizes[sizes > 0]).tolist():
                    starts, owner, prints = winnowed(words, at, width, GRAM)
                    own = sizes[owner] == width
                    names = batch.column(0)[lo:hi].take(pa.array(owner[own]))
                    exact = span_hashes(words, starts[own], starts[own] + width)
                    yield pa.RecordBatch.from_arrays(
                        [names, pa.array(np.full(len(names), width, np.int32)), pa.array(prints[own].view(np.int64)),
                         pa.array(exact.view(np.int64))], ["item_id", "width", "print", "window"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "item_id string, width int, print long, window long").distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, item_ids): one row per row of docs.

    Words are runs of ASCII letters and digits and any other non-ASCII
    characters, A-Z lower-cased. A word is hit when it lies in an occurrence
    of `window` consecutive words of an item; an item with fewer words is one
    window, one without words none. `item_ids` holds the ids, as sorted
    strings, of the items with windows in the document; an item without an id
    marks words but has no name to list. NULL texts have no words.
    """
    windows = written(_item_windows(items, window), "benchmark-windows")
    widths = sorted(r.width for r in windows.select("width").distinct().collect())  # at most `window` values
    prints = membership_filter(windows, "print", bits=24)

    def probe(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2)):
                words, at = _word_hashes(data, offsets)
                owner, first, wide, exact = [], [], [], []
                for width in widths:
                    starts, doc, least = winnowed(words, at, width, GRAM)
                    near = np.flatnonzero(perhaps_in(prints.value, least))
                    starts, doc = starts[near], doc[near]
                    owner.append(doc)
                    first.append(starts - at[doc])
                    wide.append(np.full(len(near), width))
                    exact.append(span_hashes(words, starts, starts + width).view(np.int64))
                owner = np.concatenate([*owner, np.zeros(0, np.int64)]).astype(np.int64)
                order = np.argsort(owner, kind="stable")
                flat = [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(t)[order])
                        for x, t in ((first, np.int32), (wide, np.int32), (exact, np.int64))]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=hi - lo))]).astype(np.int32)
                near = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["first", "width", "window"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], batch.column(1)[lo:hi], pa.array(np.diff(at)), near],
                    ["doc_id", "text_hash", "n_words", "near"])

    probed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")).mapInArrow(
        probe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, "
        "near array<struct<first:int,width:int,window:long>>")
    probed = written(probed.withColumn("row_no", F.monotonically_increasing_id()), "benchmark-near")
    # Windows that items share are joined once, with the list of those items.
    known = windows.groupBy("window", "width").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    hits = (probed.select("row_no", F.explode("near").alias("w")).select("row_no", "w.*").join(known, ["window", "width"])
            .groupBy("row_no").agg(F.sort_array(F.collect_set(F.struct("first", "width"))).alias("spans"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    # Spans come by first word; each adds what lies past the farthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, w: F.struct(
            (s["n"] + F.greatest(F.lit(0), w["first"] + w["width"] - F.greatest(s["end"], w["first"]))).alias("n"),
            F.greatest(s["end"], w["first"] + w["width"]).alias("end")))["n"]
    return probed.drop("near").join(hits, "row_no", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """docs without the rows that hold a benchmark window; all columns stay."""
    hit = benchmark_hits(docs, items).where("n_hit > 0").select("text_hash").distinct()
    packed = docs.select(F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    return packed.join(hit, "text_hash", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    hits = benchmark_hits(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
