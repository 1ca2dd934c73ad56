"""Exact top-k search by inner product over vectors grouped by length.

The longest vectors lie together, so a bucket can be judged by its longest
member: a query whose k-th best score so far is s needs, in that bucket, a
cosine of at least s / (query length * longest length). Over 1, the bucket is
passed over. A high threshold leaves a narrow band for each coordinate of a
partner, so the query's largest coordinates sift the bucket; a low one only
sets a least length. What is left is multiplied out exactly.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.scratch import written

BUCKET_ROWS = 4096
# Queries of one pass: they are broadcast together, 8 MB at 64 components.
QUERY_BLOCK = 1 << 14
# Local cosine thresholds from here on use coordinates, lower ones lengths.
COORDINATE_COSINE = 0.5
FOCUS = 3
_SLACK = 1e-9


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists as rows, short ones filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
        column.flatten().to_numpy(zero_copy_only=False))
    return out


def candidates(query: np.ndarray, length: float, least: float, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket (longest first) that may reach the score `least`."""
    if least <= 0 or not length:
        return np.arange(len(lengths))
    cosine = least / (length * lengths[0]) - _SLACK if lengths[0] else 2.0
    if cosine > 1:
        return np.zeros(0, np.int64)
    if cosine < COORDINATE_COSINE:
        return np.arange(np.searchsorted(-lengths, -(least / length) * (1 - _SLACK), "right"))
    left, angle = None, np.arccos(cosine)
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        own = np.arccos(np.clip(query[f] / length, -1, 1))
        high = np.cos(max(own - angle, 0)) + _SLACK
        low = np.cos(min(own + angle, np.pi)) - _SLACK
        column = units[f] if left is None else units[f, left]
        keep = np.flatnonzero((column >= low) & (column <= high))
        left = keep if left is None else left[keep]
    return left


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held at the ends of the 64-bit range."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query)) < 2**53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    exact = [sum(int(a) * b for a, b in zip(row, whole)) for row in vectors]
    return np.array([min(max(x, -2**63), 2**63 - 1) for x in exact], np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to the smaller vec_id.

    Both tables hold (row_no, vec_id, whole): whole-number components as
    doubles, and a number that tells rows apart. A query never meets the row
    with its own row_no; repeated rows are candidates like any other. Shorter
    vectors count as filled up with zeros. Queries are taken in blocks of
    QUERY_BLOCK, each of which meets every vector.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("whole", F.lit(0.0), lambda s, x: s + x * x))
    # Equal lengths are spread by id, so one frequent vector fills many tasks.
    by_length = written(vectors.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
                        .sortWithinPartitions(F.desc("length"), "vec_id"), "vectors-by-length")
    rows = queries.select("row_no", "vec_id", "whole").toLocalIterator()
    found = []
    while block := list(islice(rows, QUERY_BLOCK)):
        width = max(len(q.whole) for q in block)
        asked = np.zeros((len(block), width))
        for i, q in enumerate(block):
            asked[i, : len(q.whole)] = q.whole
        sent = spark.sparkContext.broadcast((np.array([q.row_no for q in block]), np.array([q.vec_id for q in block]), asked))
        found.append(by_length.select("row_no", "vec_id", "whole", "length").mapInArrow(
            _search(sent, k), "query_no long, query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(sent, k: int):
    def search(batches):
        numbers, names, asked = sent.value
        reach = np.sqrt((asked * asked).sum(axis=1))
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = batch.slice(at, BUCKET_ROWS)
                # A task may read several files one after the other, so lengths can rise inside a bucket.
                bucket = bucket.take(pa.array(np.argsort(-bucket.column(3).to_numpy(), kind="stable")))
                matrix = _matrix(bucket.column(2), asked.shape[1])
                row_no, ids, lengths = (bucket.column(i).to_numpy() for i in (0, 1, 3))
                units = np.ascontiguousarray((matrix / np.where(lengths, lengths, 1)[:, None]).T)
                for i, query in enumerate(asked):
                    query = np.pad(query, (0, matrix.shape[1] - len(query))) if len(query) < matrix.shape[1] else query
                    scores, held = best[i]
                    rows = candidates(query, reach[i], scores[-1] if len(scores) == k else 0, units, lengths)
                    rows = rows[row_no[rows] != numbers[i]]
                    if not len(rows):
                        continue
                    scores = np.concatenate([scores, _products(matrix[rows], query)])
                    held = np.concatenate([held, ids[rows]])
                    if len(scores) > 4 * k:
                        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                        scores, held = scores[near], held[near]
                    order = np.lexsort((held, -scores))[:k]
                    best[i] = scores[order], held[order]
        counts = np.array([len(s) for s, _ in best])
        if counts.sum():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(numbers, counts)), pa.array(np.repeat(names, counts)),
                 pa.array(np.concatenate([h for _, h in best])), pa.array(np.concatenate([s for s, _ in best]))],
                ["query_no", "query_id", "vec_id", "score"])

    return search


def whole_vectors(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """(row_no, vec_id, whole): floor(scale * component) for every usable vector.

    Rows without an id, and vectors that are NULL or hold a NULL, NaN or
    infinite component, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    # floor() gives a long; past its range a float has no fraction anyway.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double") * scale) < 2.0**62, F.floor(
        x.cast("double") * scale).cast("double")).otherwise(x.cast("double") * scale))
    return written(embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
                   .select(F.monotonically_increasing_id().alias("row_no"), F.col("vec_id").cast("long").alias("vec_id"),
                           whole.alias("whole")), "whole-vectors")


def nearest_by_product(spark: SparkSession, source: str) -> DataFrame:
    """The five best partners of every 50th vector."""
    vectors = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
