"""Product search, sharding and toxicity against exact answers on rows made here."""

import collections
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import product_search, sharding, toxicity


def test_top_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=12) * rng.choice([0.2, 1, 5])).astype(float).tolist()) for i in range(700)]
    rows += [(50, rows[50][1]), (9000, rows[3][1]), (9001, [0.0] * 12), (9002, []), (9003, [1.0, 2.0])]
    usable = len(rows)
    rows += [(None, [1.0] * 12), (9004, None), (9005, [float("nan")] * 12), (9006, [None, 1.0]), (9007, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    matrix = np.zeros((usable, 12))
    for i, (_, v) in enumerate(rows[:usable]):
        matrix[i, : len(v)] = np.floor(np.array(v, np.float32).astype(float) * 256)
    ids = np.array([r[0] for r in rows[:usable]])
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = (matrix @ matrix[q]).astype(int)
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(ids[q], n, ids[j], scores[j]) for n, j in enumerate(best, 1)]
    vectors = product_search.whole_vectors(table)
    got = product_search.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert product_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_products_over_many_small_files_read_by_one_task():
    rng = np.random.default_rng(3)
    query = rng.integers(1, 9, 8).astype(float)
    # Short and long vectors in turn, each run sorted like a file of its own.
    runs = [np.outer(np.sort(rng.uniform(low, low + 1, 40))[::-1], query) + rng.normal(size=(40, 8)) for low in (3, 1, 9, 2, 12)]
    rows = np.floor(np.concatenate([r[np.argsort(-np.linalg.norm(r, axis=1))] for r in runs]))
    table = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(200)), pa.array(np.arange(200)), pa.array(rows.tolist()), pa.array(np.linalg.norm(rows, axis=1))],
        ["row_no", "vec_id", "whole", "length"])
    sent = SimpleNamespace(value=(np.array([-1]), np.array([-1]), query[None]))
    [got] = product_search._search(sent, 5)(iter([table.slice(0, 20), table.slice(20)]))
    want = np.lexsort((np.arange(200), -(rows @ query)))[:5]
    assert got.column(2).to_pylist() == want.tolist()


def test_pruning_keeps_every_row_that_can_reach_the_score():
    rng = np.random.default_rng(2)
    for spread in (0.05, 0.3, 1.0):
        centre = rng.normal(size=8)
        rows = centre + spread * rng.normal(size=(500, 8))
        rows = rows[np.argsort(-np.linalg.norm(rows, axis=1))]
        lengths = np.linalg.norm(rows, axis=1)
        scores = rows @ centre
        least = np.sort(scores)[-20]
        kept = product_search.candidates(centre, np.linalg.norm(centre), least, (rows / lengths[:, None]).T, lengths)
        assert set(np.flatnonzero(scores >= least)) <= set(kept)


@pytest.mark.parametrize("n", [0, 5, 500])
def test_shards_are_even_and_keep_equal_texts_together(spark, n):
    rnd = random.Random(4)
    rows = [(rnd.choice([i, i, None, 7]), rnd.choice([f"text {i % 120}", f"own {i}", None, "é"])) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.even_shards(table, shards=6).collect()
    assert collections.Counter((r.doc_id, r.size) for r in got) == collections.Counter((i, 8 + len((t or "").encode())) for i, t in rows)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(6)]
    assert max(counts) - min(counts) <= 1 and all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_groups_that_fit_a_shard_end_on_one(spark):
    copies = {"large": 90, "medium": 60, "larger than a shard": 130, **{f"pair {i}": 2 for i in range(40)}}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"own {i}" for i in range(240)]
    random.Random(6).shuffle(texts)
    got = sharding.even_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=6).collect()
    homes = collections.defaultdict(set)
    for r in got:
        homes[texts[r.doc_id]].add(r.shard)
    assert {t for t, shards in homes.items() if len(shards) > 1} == {"larger than a shard"}
    assert len(homes["larger than a shard"]) == 2 and set(collections.Counter(r.shard for r in got).values()) == {100}


def test_toxicity_learns_words_and_their_beginnings(spark):
    rnd = random.Random(5)
    clean = ["".join(rnd.choices("aeioustrnm", k=rnd.randint(3, 8))) for _ in range(300)]
    rows = []
    for i in range(600):  # made-up insults: a plain word and a stem with endings
        words, bad = rnd.choices(clean, k=40), i % 5 == 0
        if bad:
            words[rnd.randrange(40)] = "Zorkhead," if i % 2 else "quibl" + rnd.choice(clean)
        rows.append((i, " ".join(words), int(bad)))
    rows += [(1000, None, 0), (1001, "", 0), (None, "zorkhead", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] is None or r[0] % 2 or r[0] % 10 == 0], "doc_id long, toxic int")
    model = toxicity.fit(docs, toxicity.learning_labels(labels))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model, ["doc_id"]).select("row.doc_id", "score").collect()}
    assert all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows if i is None or i < 1000]
    assert np.mean(right) > 0.97 and got[1000] == got[1001] < 0.1
    none = toxicity.fit(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, none, ["doc_id"]).collect()} == {0.5}
