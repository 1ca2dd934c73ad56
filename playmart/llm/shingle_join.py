"""Jaccard join of documents on word shingles, with classes of linked documents.

Candidates meet in tiles: documents that share one of their smallest shingle
hashes, in order of set size, each compared only with sets up to a third
larger. A hashed bitmap stands for each set; the bits in which two bitmaps
differ bound the overlap from above, and most pairs end there. Pairs that pass
draw documents into families. Each family then meets once with its whole sets,
and sorted-array intersections decide.

A linked pair shares none of the SKETCH smallest hashes with a probability of
at most (1 - SIMILARITY) ** SKETCH, under 1e-14: rarer than a collision of the
64-bit hashes themselves. Sets with fewer than 4 * SKETCH shingles always meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.components import components
from playmart.llm.kernels import WHITESPACE, byte_symbols, lower_ascii, span_hashes, text_slices, word_spans
from playmart.llm.repeats import keyed
from playmart.llm.scratch import membership_filter, perhaps_in, written

SHINGLE = 5
# Linked when SIMILARITY[1] * intersection >= SIMILARITY[0] * union.
SIMILARITY = 75, 100
SKETCH = 24
# Larger groups are cut into blocks: by documents for tiles, by shingles (64 MB of hashes) for families.
TILE_DOCUMENTS = 1 << 14
FAMILY_SHINGLES = 1 << 23


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after another, and offsets.

    A text with fewer words than a shingle is one shingle; without words, none.
    """
    data = lower_ascii(data)
    starts, ends, at = word_spans(data, offsets, WHITESPACE)
    words = span_hashes(byte_symbols(data), starts, ends)
    sizes = np.diff(at)
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    doc = np.repeat(np.arange(len(sizes)), counts)
    first = at[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = span_hashes(words, first, first + np.minimum(SHINGLE, sizes[doc]))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(sizes)))])


def bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """One bitmap per set, at least a bit per shingle: each bit tells if an odd number of shingles fall on it."""
    sizes = np.diff(offsets)
    widths = 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    start = np.cumsum(widths) - widths
    doc = np.repeat(np.arange(len(sizes)), sizes)
    cell = start[doc] + (hashes & (widths[doc] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(cell, minlength=int(widths.sum())) & 1).astype(bool), bitorder="little").tobytes()
    return [odd[a // 8: (a + w) // 8] for a, w in zip(start.tolist(), widths.tolist())]


def linked(common: int, one: int, other: int) -> bool:
    return common > 0 and SIMILARITY[1] * common >= SIMILARITY[0] * (one + other - common)


def _folded(maps: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each bitmap width in 64-bit words: the maps of at least that width, folded to it, and each row's place."""
    words = np.array([len(m) // 8 for m in maps])
    out: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    wider, rows = None, np.zeros(0, np.int64)
    width = int(words.max(initial=1))
    while width:
        own = np.flatnonzero(words == width)
        fresh = np.frombuffer(b"".join([maps[i] for i in own]), np.uint64).reshape(-1, width)
        # Halving a parity bitmap is an exclusive or of its halves.
        wider = fresh if wider is None else np.concatenate([wider[:, :width] ^ wider[:, width:], fresh])
        rows = np.concatenate([rows, own])
        place = np.full(len(maps), -1)
        place[rows] = np.arange(len(rows))
        if len(own):
            out[width] = wider, place
        width //= 2
    return out


def joined(group: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, maps: list[bytes], sets: list[np.ndarray] | None) -> np.ndarray:
    """For each row, the smallest node that it is joined with through pairs inside its groups.

    Rows come by group and size. Without sets, pairs whose bitmaps allow a
    link count; with them, pairs that are linked. Pairs already joined are not
    looked at again.
    """
    names, node = np.unique(nodes, return_inverse=True)
    root = np.arange(len(names))
    words = np.array([len(m) // 8 for m in maps])
    for width, (bits, place) in sorted(_folded(maps).items()):
        left, step = np.flatnonzero(words == width), 0
        while len(left):
            step += 1
            left = left[left + step < len(group)]
            right = left + step
            near = (group[left] == group[right]) & (SIMILARITY[1] * sizes[left] >= SIMILARITY[0] * sizes[right])
            left, right = left[near], right[near]
            apart = root[node[left]] != root[node[right]]
            a, b = left[apart], right[apart]
            if not len(a):
                continue
            differing = np.bitwise_count(bits[place[a]] ^ bits[place[b]]).sum(axis=1, dtype=np.int64)
            # overlap <= (sum of sizes - differing bits) / 2
            most = (sizes[a] + sizes[b] - differing) // 2
            may = SIMILARITY[1] * most >= SIMILARITY[0] * (sizes[a] + sizes[b] - most)
            a, b = a[may], b[may]
            if sets is not None:
                for i, j in zip(a.tolist(), b.tolist()):
                    x, y = root[node[i]], root[node[j]]
                    if x != y and linked(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), len(sets[i]), len(sets[j])):
                        root[root == max(x, y)] = min(x, y)
                continue
            x, y = root[node[a]], root[node[b]]
            while len(x):
                hook = np.arange(len(names))
                np.minimum.at(hook, np.maximum(x, y), np.minimum(x, y))
                while (hook[hook] != hook).any():
                    hook = hook[hook]
                root = hook[root]
                x, y = root[node[a]], root[node[b]]
                x, y = x[x != y], y[x != y]
    return names[root[node]]


def _whole_groups(batches) -> Iterator[pa.Table]:
    """Batches of rows sorted by their first column, cut only between its values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(0)[-1].as_py() != keys[0] or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _join_rows(exact: bool):
    def join(batches):
        for table in _whole_groups(batches):
            if table.num_rows < 2:
                continue
            group, sizes, nodes = (table.column(i).to_numpy() for i in range(3))
            sets = [np.frombuffer(b, np.uint64) for b in table.column(4).to_pylist()] if exact else None
            found = joined(group, sizes, nodes, table.column(3).to_pylist(), sets)
            pairs = np.unique(np.stack([nodes, found], 1)[nodes != found], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return join


def in_blocks(rows: DataFrame, group: str, weights: DataFrame, most: int) -> DataFrame:
    """rows, with every group heavier than `most` cut into blocks of about that weight.

    `weights` holds (group, weight). Each pair of blocks becomes a group of its
    own, so any two rows of a group still meet, in some task. A row is copied
    once per block of its group; rows of other groups stay single.
    """
    heavy = written(weights.where(F.col("weight") > most)
                    .select(group, F.ceil(F.col("weight") / most).cast("int").alias("blocks")), "heavy-groups")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other")
    pair = F.xxhash64(group, F.least(own, "other"), F.greatest(own, "other"))
    return (rows.join(heavy, group, "left").select("*", every)
            .withColumn(group, F.when(F.col("blocks").isNull(), F.col(group)).otherwise(pair)).select(rows.columns))


def duplicate_classes(docs: DataFrame, tile_documents: int = TILE_DOCUMENTS, family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """(doc_key, doc_id, n_shingles, class): one row per row of docs.

    `doc_key` is a hash of id and text, `class` the key that all documents
    reachable by links share. Documents with equal sets are linked; those
    without words have a class of their own. No task holds more than two
    blocks of a tile or family, whatever its size; the limits change no result.
    """
    docs = keyed(docs)

    def describe(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2)):
                hashes, at = shingle_sets(data, offsets)
                sizes = np.diff(at)
                small = np.minimum(sizes, SKETCH)
                doc = np.repeat(np.arange(hi - lo), small)
                sketch = hashes[at[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(small) - small, small)].view(np.int64)
                ends = pa.array(np.concatenate([[0], np.cumsum(small)]), pa.int32())
                whole = span_hashes(hashes, at[:-1], at[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], batch.column(1)[lo:hi], pa.array(sizes), pa.array(whole),
                     pa.ListArray.from_arrays(ends, pa.array(sketch)), pa.array(bitmaps(hashes, at), pa.binary())],
                    ["doc_key", "doc_id", "n_shingles", "set_hash", "sketch", "bits"])

    described = written(docs.mapInArrow(
        describe, "doc_key long, doc_id long, n_shingles long, set_hash long, sketch array<long>, bits binary"), "shingle-sketches")
    # One document stands for all with the same set.
    equal = ["set_hash", "n_shingles"]
    alike = written(described.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_key").alias("node")), "equal-sets")
    shown = described.join(alike.select(F.col("node").alias("doc_key")), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    shown = written(shown.select(F.col("doc_key").alias("node"), "n_shingles", "sketch", "bits"), "distinct-sets")

    keys = written(shown.select(F.explode("sketch").alias("tile")).groupBy("tile").agg(F.count("*").alias("weight"))
                   .where("weight > 1"), "shared-hashes")
    shared = membership_filter(keys, "tile")

    def spread(batches):
        for batch in batches:
            sketch = batch.column(2)
            flat = sketch.flatten().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(sketch.offsets.to_numpy()))
            keep = np.flatnonzero(perhaps_in(shared.value, flat))
            at = pa.array(rows[keep])
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat[keep]), batch.column(1).take(at), batch.column(0).take(at), batch.column(3).take(at)],
                ["tile", "n_shingles", "node", "bits"])

    tiles = shown.mapInArrow(spread, "tile long, n_shingles long, node long, bits binary")
    tiles = (in_blocks(tiles, "tile", keys, tile_documents)
             .repartition("tile").sortWithinPartitions("tile", "n_shingles", "node"))
    families = written(components(tiles.mapInArrow(_join_rows(exact=False), "a long, b long")), "families")
    wanted = membership_filter(families, "node")

    def gather(batches):
        for batch in batches:
            batch = batch.filter(pa.array(perhaps_in(wanted.value, batch.column(0).to_numpy())))
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hashes, at = shingle_sets(data, offsets)
                sent = hashes.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(np.diff(at)), pa.array(bitmaps(hashes, at), pa.binary()),
                     pa.array([sent[8 * a: 8 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())],
                    ["node", "n_shingles", "bits", "shingles"])

    sets = docs.select("doc_key", "text").mapInArrow(gather, "node long, n_shingles long, bits binary, shingles binary")
    weights = shown.join(families, "node").groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    exact = sets.join(families, "node").select("root", "n_shingles", "node", "bits", "shingles")
    exact = (in_blocks(exact, "root", weights, family_shingles)
             .repartition("root").sortWithinPartitions("root", "n_shingles", "node"))
    classes = components(exact.mapInArrow(_join_rows(exact=True), "a long, b long"))
    node = F.coalesce("root", "node", "doc_key")
    return (described.join(alike, equal, "left").join(classes, "node", "left")
            .select("doc_key", "doc_id", "n_shingles", node.alias("class")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """docs with one row left of each class: that with the smallest doc_id, ties by text; others keep every column."""
    rows = duplicate_classes(docs)
    best = (rows.where("n_shingles > 0").groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("best"))
            .select(F.col("best.doc_key").alias("kept")))
    lone = rows.where("n_shingles = 0").select(F.col("doc_key").alias("kept")).distinct()
    key = F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))
    packed = docs.select(key.alias("kept"), F.struct(*docs.columns).alias("row"))
    return packed.join(best.unionByName(lone), "kept", "left_semi").dropDuplicates(["kept"]).select("row.*")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Set size and smallest linked doc_id of every document."""
    rows = written(duplicate_classes(spark.read.parquet(f"{source}/documents.parquet")), "classes")
    first = rows.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "class").select("doc_id", "n_shingles", "component_id")
