"""How the filters of a corpus overlap: what each removes, in every order.

Documents are counted once by which filters they fail, a table of 2 x 2 x ...
cells for each part of the corpus. Every question about an order of filters is
then a sum over that table: along each filter's axis it takes the documents
that pass, those that fail, or all. No order is ever run over the documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.kernels import WHITESPACE, byte_symbols, mix, span_hashes, text_slices, word_spans
from playmart.llm.scratch import written

SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
COUNTS = ("n", "good", "toxic")
EFFECTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
LETTERS = "abcdefghijklmnop"
PARTS = 64  # contracted at once


def failed_filters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of the filters A to D that each text fails.

    A: under 200 words; B: fewer than half of the words are distinct; C: more
    than 3 % of the characters are A-Z; D: holds one of #$%&*|.
    """
    starts, ends, words = word_spans(data, offsets, WHITESPACE)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    # A word's hash together with its text's number is new when the word is.
    first = np.unique(span_hashes(byte_symbols(data), starts, ends) ^ mix(owner.astype(np.uint64)), return_index=True)[1]
    n, distinct = np.diff(words), np.bincount(owner[first], minlength=len(offsets) - 1)

    def count(which):
        return np.diff(np.searchsorted(np.flatnonzero(which), offsets))

    characters = np.diff(offsets) - count((data & 0xC0) == 0x80)
    failed = [n < 200, 100 * distinct < 50 * n, 100 * count((data >= 65) & (data <= 90)) > 3 * characters, count(SYMBOLS[data]) > 0]
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(failed))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cell, n, good, toxic): documents of each part by the filters A to E that they fail.

    Bit 0 of `cell` stands for A and bit 4 for E, which fails every document
    whose text a smaller doc_id has too. The part is `lang`, NULL as an empty
    string; NULL texts count as empty, a NULL doc_id as the smallest. Of rows
    with the same text and the same doc_id, one passes E. `good` and `toxic`
    count documents with quality = 1 and toxic = 1 in `labels`; those without
    a label are neither.
    """

    def judge(batches):
        for batch in batches:
            cells = [failed_filters(data, offsets) for _, _, data, offsets in text_slices(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate([*cells, np.zeros(0, np.int32)]), pa.int32())],
                                             ["name", "doc_id", "part", "cell"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    facts = docs.select(F.unhex(F.sha2(text.cast("binary"), 256)).alias("name"), "doc_id",
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text")).mapInArrow(
        judge, f"name binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, cell int")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    thin = written(facts.join(marks, "doc_id", "left").select(
        "name", "doc_id", "part", "cell", F.lit(1).cast("long").alias("n"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))), "filter-failures")
    # All documents count as copies first; the first one of each text then moves to the cells that pass.
    copies = thin.groupBy("part", "cell").agg(*(F.sum(k).alias(k) for k in COUNTS)).withColumn("cell", F.col("cell") + 16)
    first = thin.groupBy("name").agg(F.min(F.struct("doc_id", "part", "cell", *COUNTS)).alias("first")).select("first.*")
    first = first.groupBy("part", "cell").agg(*(F.sum(k).alias(k) for k in COUNTS))
    moved = first.withColumn("cell", F.col("cell") + 16).select("part", "cell", *(-F.col(k) for k in COUNTS))
    return copies.union(first).union(moved).groupBy("part", "cell").agg(*(F.sum(k).alias(k) for k in COUNTS))


def order_effects(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every step of every order of the filters does, from (part, cell, n, good, toxic).

    One row per part, order and step, zeros included: `kept` after the step,
    `removed` by it, `redundant` (fails the filter, but an earlier one removed
    it), `unique_fails` (fails no other filter), `good_lost` and `toxic_lost`
    (of the removed), and `shapley`, the filter's removals summed over all
    orders. `filters` names the bits of `cell`, one letter each, the lowest
    bit first. Work and rows grow with the factorial of their number.
    """
    k = len(filters)
    steps = [(order, at) for order in itertools.permutations(range(k)) for at in range(k)]

    def selected(pick) -> np.ndarray:
        """(step, axis, pass or fail): which documents each step's question takes along each axis."""
        return np.array([[pick(order.index(axis), at) for axis in range(k)] for order, at in steps], np.int64)

    questions = {
        "kept": selected(lambda place, at: PASS if place <= at else ALL),
        "removed": selected(lambda place, at: PASS if place < at else FAIL if place == at else ALL),
        "failing": selected(lambda place, at: FAIL if place == at else ALL),
        "unique_fails": selected(lambda place, at: FAIL if place == at else PASS),
    }
    own = np.array([order[at] for order, at in steps])
    names = ["".join(filters[f] for f in order) for order, _ in steps]
    axes = LETTERS[:k]
    contraction = f"z{axes},{','.join('y' + a for a in axes)}->zy"

    def contract(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, PARTS):
                few = batch.slice(row, PARTS)
                # The lowest bit is the last axis of a reshaped table, so the axes are turned round.
                table = np.array(few.column(1).to_pylist(), np.int64).reshape(-1, len(COUNTS), *[2] * k)
                table = table.transpose(0, 1, *range(k + 1, 1, -1))

                def asked(question, count=0):
                    picks = questions[question]
                    return np.einsum(contraction, table[:, count], *(picks[:, a] for a in range(k)), optimize=True)

                removed = asked("removed")
                per_filter = np.stack([removed[:, own == f].sum(1) for f in range(k)], 1)
                columns = [asked("kept"), removed, asked("failing") - removed, asked("unique_fails"),
                           asked("removed", 1), asked("removed", 2), per_filter[:, own]]
                yield pa.RecordBatch.from_arrays(
                    [few.column(0).take(pa.array(np.repeat(np.arange(len(table)), len(steps)))),
                     pa.array(names * len(table)), pa.array(np.tile([at + 1 for _, at in steps], len(table)).astype(np.int32)),
                     *(pa.array(c.reshape(-1)) for c in columns)],
                    ["part", "filter_order", "step", *EFFECTS])

    # One row per part with its whole table, cells without documents as zeros.
    held = F.map_from_entries(F.collect_list(F.struct("cell", F.array(*COUNTS).alias("counts"))))
    flat = F.flatten(F.transform(F.array(*(F.lit(i) for i in range(len(COUNTS)))), lambda c: F.transform(
        F.sequence(F.lit(0), F.lit(2 ** k - 1)), lambda cell: F.coalesce(F.try_element_at("held", cell)[c], F.lit(0)))))
    return cells.groupBy("part").agg(held.alias("held")).select("part", flat.alias("table")).mapInArrow(
        contract, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in EFFECTS))


def filter_order_effects(spark: SparkSession, source: str) -> DataFrame:
    """The five text filters over all documents, in all 120 orders."""
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    return order_effects(failure_counts(docs, labels), "ABCDE")
