"""Windows of text that occur more than once, found without comparing documents.

Two equal windows have equal fingerprints (the smallest gram hash inside), and
so have the half windows inside them. A first pass counts the places of the
half windows' fingerprints; a window can be repeated only if each of its halves
has one with several. A second pass sends those windows, grouped by fingerprint, to where their Rabin-Karp hashes are compared. Repeated windows
that overlap come back as one span. A very frequent fingerprint, such as that
of a common phrase, is told apart further by the largest gram hash inside.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.kernels import chosen_grams, mix, row_runs, span_hashes, text_slices, window_starts, winnowed
from playmart.llm.scratch import membership_filter, perhaps_in, written

# Fingerprints with more places than this are refined.
FREQUENT = 1 << 13
# Windows sent as so many bytes are compared at a time: each takes about a hundred bytes then.
COMPARED_BYTES = 1 << 20

# (bytes, offsets) of some texts to (symbols, offsets): what windows are made of.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_key, doc_id, text): a key from id and text, which equal rows share."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def repeated_spans(docs: DataFrame, symbols: Symbols, width: int, gram: int, earlier_only: bool,
                   text_rows: bool = False, frequent: int = FREQUENT) -> DataFrame:
    """(doc_key, spans): ranges of symbols covered by repeated windows, for documents that have any.

    With earlier_only, a window counts as repeated when it also starts in a
    document with a smaller doc_id (NULL is the smallest); otherwise when it
    starts anywhere else, the same document included. text_rows, for symbols
    that are bytes, sends stretches of text and hashes them where they meet:
    less than a hash for every byte.
    """
    half = max(gram, width // 2)

    def choose(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                prints, places = np.unique(chosen_grams(symbols(data, offsets)[0], half, gram), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(places)], ["print", "places"])

    places = written(docs.select("text").mapInArrow(choose, "print long, places long").groupBy("print")
                     .agg(F.sum("places").alias("places")).where("places > 1"), "fingerprints")
    several = membership_filter(places, "print")
    common = membership_filter(places.where(F.col("places") > frequent), "print", bits=24)

    def send(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2)):
                units, at = symbols(data, offsets)
                starts, owner, prints = winnowed(units, at, width, gram)
                begin, _, halves = winnowed(units, at, half, gram)
                once = np.zeros(len(units) + 1, np.int32)
                once[begin + 1] = ~perhaps_in(several.value, halves)
                once = np.cumsum(once, dtype=np.int32)
                near = np.flatnonzero(once[starts + width - half + 1] == once[starts])
                if not len(near):
                    continue
                # A window's smallest gram is also that of a half inside it.
                often = near[perhaps_in(common.value, prints[near] ^ np.uint64(width ^ half))]
                if len(often):
                    prints[often] = mix(prints[often] + winnowed(units, at, width, gram, largest=True)[2][often])
                starts, owner, prints = starts[near], owner[near], prints[near]
                new = np.ones(len(near), bool)
                new[1:] = (np.diff(near) > 1) | (owner[1:] != owner[:-1]) | (prints[1:] != prints[:-1])
                first = np.flatnonzero(new)
                ends = np.append(first[1:], len(near)).astype(np.int64)
                # A long stretch of one fingerprint (periodic text) is still one row of its document.
                sent = data if text_rows else span_hashes(units, starts, starts + width)
                bounds = ((starts[first], starts[ends - 1] + width) if text_rows else (first, ends))
                rows = pa.array(owner[first] + lo)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[first].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(starts[first] - at[owner[first]]),
                     pa.array([sent[a:b].tobytes() for a, b in zip(*(x.tolist() for x in bounds))], pa.binary())],
                    ["print", "doc_key", "doc_id", "first", "windows"])

    runs = (docs.select("doc_key", F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "text")
            .mapInArrow(send, "print long, doc_key long, doc_id long, first long, windows binary")
            .repartition("print").sortWithinPartitions("print", "doc_id"))
    spans = runs.mapInArrow(_compare(symbols if text_rows else None, width, earlier_only), "doc_key long, first long, last long")
    return written(spans.groupBy("doc_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "repeated-spans")


def _compare(symbols: Symbols | None, width: int, earlier_only: bool):
    """Marks repeated windows in rows sorted by fingerprint and document.

    Rows stream through: from one batch to the next only the distinct windows
    of the last fingerprint are remembered, so its rows need not fit in memory.
    """

    def compare(batches):
        held = {k: np.zeros(0, t) for k, t in
                (("hash", np.uint64), ("doc", np.int64), ("key", np.int64), ("at", np.int64), ("told", bool))}
        for batch in (b.slice(lo, hi - lo) for b in batches for lo, hi in row_runs(b.column(4), COMPARED_BYTES)):
            prints, keys, docs, firsts = (batch.column(i).to_numpy() for i in range(4))
            blobs = batch.column(4).to_pylist()
            sent = np.frombuffer(b"".join(blobs), np.uint8)
            offsets = np.concatenate([[0], np.cumsum([len(b) for b in blobs])])
            if symbols:
                starts, at = window_starts(offsets, width)
                hashes, sizes = span_hashes(symbols(sent, offsets)[0], starts, starts + width), np.diff(at)
            else:
                hashes, sizes = sent.view(np.uint64), np.diff(offsets) // 8
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            now = {"hash": hashes, "doc": np.repeat(docs, sizes), "key": np.repeat(keys, sizes),
                   "at": np.repeat(firsts, sizes) + within, "told": np.zeros(len(within), bool)}
            last = np.concatenate([np.ones(len(held["hash"]), bool), np.repeat(prints == prints[-1], sizes)])
            if len(held["hash"]) and prints[0] != held_print:
                last = last[len(held["hash"]):]
            else:
                now = {k: np.concatenate([held[k], now[k]]) for k in now}
                last[: len(held["hash"])] = prints[0] == prints[-1]
            order = np.argsort(now["hash"], kind="stable")  # rows came by document, so the first is the earliest
            now, last = {k: v[order] for k, v in now.items()}, last[order]
            new = np.ones(len(order), bool)
            new[1:] = now["hash"][1:] != now["hash"][:-1]
            group = np.cumsum(new) - 1
            if earlier_only:
                repeated = now["doc"] > now["doc"][new][group]
            else:
                repeated = np.bincount(group)[group] > 1
            fresh = repeated & ~now["told"]
            if earlier_only:  # remembered windows were judged before
                fresh[order < len(order) - sizes.sum()] = False
            yield _spans(now["key"][fresh], now["at"][fresh], width)
            keep = new & last
            held = {k: v[keep] for k, v in now.items()}
            held["told"] = held["told"] | repeated[keep]
            held_print = prints[-1]

    return compare


def _spans(keys: np.ndarray, at: np.ndarray, width: int) -> pa.RecordBatch:
    """Windows that follow each other as spans of symbols."""
    order = np.lexsort((at, keys))
    keys, at = keys[order], at[order]
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (np.diff(at) > 1)
    first = np.flatnonzero(new)
    ends = np.append(first[1:], len(at)).astype(np.int64) - 1
    return pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(at[first]), pa.array(at[ends] + width)],
                                      ["doc_key", "first", "last"]) if len(at) else pa.RecordBatch.from_arrays(
        [pa.array([], pa.int64())] * 3, ["doc_key", "first", "last"])


def span_bounds(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end symbols of one document's spans; empty for NULL."""
    own = column[row].as_py() or []
    return np.array([s["first"] for s in own], np.int64), np.array([s["last"] for s in own], np.int64)
