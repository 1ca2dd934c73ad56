"""Toxicity scores from the nearest labelled examples.

Documents are TF-IDF vectors over the terms that tell the labels apart: whole
words and word beginnings, so inflected forms meet. Inverse document
frequencies count every document. The examples lie in an inverted index whose
blocks know their largest weight per term; a search takes the blocks in order
of the cosine they can reach at most and stops when none can improve the k
best, so the neighbours are exact. They vote by cosine, against the share of
toxic examples without any of the terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from playmart.llm.kernels import (
    NOT_ALPHANUMERIC,
    beginnings,
    byte_symbols,
    lower_ascii,
    span_hashes,
    text_slices,
    word_spans,
)
from playmart.llm.scratch import written

# The classifier learns from at most this many labelled documents, drawn by a hash of their id.
MAX_EXAMPLES = 12_000
MAX_TERMS = 2_000
# A term must occur in this share of toxic examples (and in three), and most of its examples be toxic.
MIN_SUPPORT = 0.02
MIN_TOXIC_SHARE = 0.8
BEGINNINGS = (4, 5)
NEIGHBOURS = 15
BLOCK = 64
THRESHOLD = 0.7


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of every word and word beginning."""
    data = lower_ascii(data)
    starts, ends, words = word_spans(data, offsets, NOT_ALPHANUMERIC)
    symbols = byte_symbols(data)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    found = [span_hashes(symbols, starts, ends)]
    # A beginning is another term than the word of the same letters.
    found += [span_hashes(symbols, starts, beginnings(data, starts, ends, n)) ^ np.uint64(n) for n in BEGINNINGS]
    return np.concatenate(found), np.concatenate([doc] * len(found))


class Neighbours:
    """Exact cosine search among labelled examples, by blocks of an inverted index."""

    def __init__(self, weights: np.ndarray, toxic: np.ndarray, ids: np.ndarray):
        self.toxic, self.ids = toxic, ids
        self.blocks = [weights[at: at + BLOCK] for at in range(0, len(weights), BLOCK)]
        self.highest = np.array([b.max(axis=0) for b in self.blocks]) if self.blocks else np.zeros((0, weights.shape[1]))

    def search(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples and cosines of the nearest neighbours, the nearest first, ties in example order."""
        reach = self.highest[:, terms] @ weights
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= 0 or len(cosines) == NEIGHBOURS and reach[block] < cosines[-1]:
                break
            own = self.blocks[block][:, terms] @ weights
            rows = np.concatenate([rows, block * BLOCK + np.flatnonzero(own > 0)])
            cosines = np.concatenate([cosines, own[own > 0]])
            order = np.lexsort((rows, -np.round(cosines, 12)))[:NEIGHBOURS]
            rows, cosines = rows[order], cosines[order]
        return rows, cosines


def _term_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=-1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Model learned from labelled documents: terms, their document frequencies over all docs, and examples.

    `labels` holds (doc_id, toxic); rows with a NULL take no part, and an id
    with both labels counts as toxic. Without usable labels every score is 0.5.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    # At most MAX_EXAMPLES short rows, so safe to broadcast.
    examples = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .dropDuplicates(["doc_id"]), "toxicity-examples")

    def spread(batches):
        for batch in batches:
            labels_of = batch.column(1).to_numpy(zero_copy_only=False)
            # Each slice is counted on its own, so a batch's terms never lie in memory together.
            for lo, hi, data, offsets in text_slices(batch.column(0), 1 << 20):
                terms, doc = term_hashes(data, offsets)
                order = np.lexsort((doc, terms))
                terms, doc = terms[order], doc[order]
                new = np.ones(len(terms), bool)
                new[1:] = terms[1:] != terms[:-1]
                first = new.copy()  # of a term in a document
                first[1:] |= doc[1:] != doc[:-1]
                which = np.cumsum(new)[first] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[new].view(np.int64)), pa.array(np.bincount(which)),
                     pa.array(np.bincount(which, labels_of[lo:hi][doc[first]] > 0).astype(np.int64))], ["term", "n", "toxic"])

    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("toxic") > 0).cast("long")), F.lit(0)).alias("toxic")).first()
    support = max(3, MIN_SUPPORT * totals.toxic)
    telling = (examples.select("text", "toxic").mapInArrow(spread, "term long, n long, toxic long").groupBy("term")
               .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= support) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n")))
               .orderBy(F.desc("toxic"), "term").limit(MAX_TERMS).collect())
    terms = np.sort(np.array([r.term for r in telling], np.int64).view(np.uint64))

    def frequencies(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                which, doc = _known(terms, *term_hashes(data, offsets))
                total += np.bincount(np.unique(doc * len(terms) + which) % max(1, len(terms)), minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(total)], ["term", "n"])

    found = np.zeros(len(terms))
    n_docs = docs.count()
    if len(terms):
        for r in docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            found[r.term] = r.n
    idf = np.log((n_docs + 1) / (found + 1)) + 1

    def count(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2)):
                which, doc = _known(terms, *term_hashes(data, offsets))
                counts = np.bincount(doc * len(terms) + which, minlength=(hi - lo) * len(terms)).reshape(hi - lo, len(terms))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], batch.column(1)[lo:hi], pa.array(list(counts.astype(np.int32)), pa.list_(pa.int32()))],
                    ["doc_id", "toxic", "counts"])

    # Only examples with a telling term go to the index; the rest is two numbers.
    seen = (examples.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(count, "doc_id long, toxic int, counts array<int>")
            .where(F.exists("counts", lambda c: c > 0)).orderBy("doc_id").collect()) if len(terms) else []
    toxic = np.array([r.toxic > 0 for r in seen], float)
    counts = np.array([r.counts for r in seen], float).reshape(len(seen), len(terms))
    base = (totals.toxic - toxic.sum() + 0.5) / (totals.n - len(seen) + 1)
    return {"terms": terms, "idf": idf, "examples": _term_vectors(counts, idf), "toxic": toxic,
            "ids": np.array([r.doc_id for r in seen], np.int64), "base": float(base)}


def _known(terms: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the term, document) of the hashes that are terms of the model."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A byte of the hash sifts most words out before the search.
    low = np.zeros(1 << 16, bool)
    low[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
    near = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(terms, hashes[near]), len(terms) - 1)
    right = terms[at] == hashes[near]
    return at[right], doc[near[right]]


def score(docs: DataFrame, model: dict, keep: list[str]) -> DataFrame:
    """(row, score, evidence) for every row of docs.

    `row` is a struct of the columns named in keep, so no name can clash.
    `score` is from 0 to 1; `evidence` lists the doc_ids of the nearest
    examples. NULL and empty texts have no terms and score like documents
    without any. Repeated rows score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    # Rows that keep their text are not sent with a second copy of it.
    has_text = "text" in keep and docs.schema["text"].dataType == StringType()

    def rate(batches):
        m = sent.value
        terms, index = m["terms"], Neighbours(m["examples"], m["toxic"], m["ids"])
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(0).field("text") if has_text else batch.column(1)):
                which, doc = _known(terms, *term_hashes(data, offsets))
                scores, evidence = np.full(hi - lo, m["base"]), [[]] * (hi - lo)
                cells, counts = np.unique(doc * max(1, len(terms)) + which, return_counts=True)
                owner = cells // max(1, len(terms))
                edges = np.flatnonzero(np.diff(owner, prepend=-1))
                for a, b in zip(edges, [*edges[1:], len(cells)]):
                    own = cells[a:b] % len(terms)
                    rows, cosines = index.search(own, _term_vectors(counts[a:b].astype(float), m["idf"][own]))
                    votes = cosines ** 2
                    # The base rate votes with the weight of a faint neighbour.
                    scores[owner[a]] = (votes @ m["toxic"][rows] + 0.1 * m["base"]) / (votes.sum() + 0.1)
                    evidence[owner[a]] = m["ids"][rows].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["row", "score", "evidence"])

    packed = docs.select(F.struct(*keep).alias("row"), *([] if has_text else [F.col("text").cast("string").alias("text")]))
    added = _parse_datatype_string("score double, evidence array<long>")
    return packed.mapInArrow(rate, StructType([StructField("row", packed.schema["row"].dataType), *added.fields]))


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels that may be learned from; the remaining third, by checksum of the id, is held out."""
    return labels.where(~held_out("doc_id")).select("doc_id", "toxic")


def held_out(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def acceptable_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without the rows scored toxic; all columns stay."""
    return score(docs, fit(docs, learning_labels(labels)), docs.columns).where(F.col("score") < THRESHOLD).select("row.*")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score of every document, with a third of the ids held out from learning."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = fit(docs, learning_labels(spark.read.parquet(f"{source}/labels.parquet")))
    return score(docs, model, ["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), F.coalesce(held_out("row.doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
