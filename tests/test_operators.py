"""Operators against brute-force answers."""

import random

from conftest import multiset

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.operators.quantiles import exact_quantiles
from playmart.operators.sampling import hashed_sample
from playmart.operators.topk import top_k
from pyspark.sql import functions as F


def brute(values, p):
    return float(np.percentile(np.array(values, dtype=float), p * 100, method="linear"))


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(0, 250), 1) for _ in range(3000)] + [0.0] * 1000 + [120.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "tempo double")
    got = exact_quantiles(df, "tempo", [0.25, 0.5, 0.75, 0.0, 1.0], buckets=16)
    want = [brute(values, p) for p in (0.25, 0.5, 0.75, 0.0, 1.0)]
    assert np.allclose(got, want, rtol=0, atol=1e-9)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40))
def test_exact_quantiles_property(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.1, 0.5, 0.9], buckets=4)
    assert np.allclose(got, [brute(values, p) for p in (0.1, 0.5, 0.9)], atol=1e-9)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, "v", [0.5]) == [None]


def test_top_k_ranks_with_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), (None, 3)], "k string, n int")
    got = [(r.rank, r.k) for r in top_k(df, 3, [F.col("n").desc(), F.col("k").asc_nulls_last()]).collect()]
    assert got == [(1, "a"), (2, "b"), (3, None)]


def test_hashed_sample_is_repeatable_and_uniform(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in hashed_sample(df, 3000, "k", seed=42).collect()}
    b = {r.k for r in hashed_sample(df.repartition(7), 3000, "k", seed=42).collect()}
    c = {r.k for r in hashed_sample(df, 3000, "k", seed=43).collect()}
    assert a == b and len(a) == 3000 and a != c
    low = sum(1 for k in a if int(k) < 10000)
    assert 1300 < low < 1700
    assert hashed_sample(df.limit(10), 3000, "k").count() == 10


def test_first_rows_matches_full_sort(spark):
    from playmart.operators.topk import first_rows

    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.choice([None, 1.5, float("nan"), -2.0, 7.0]), rng.randint(0, 50))
            for _ in range(5000)]
    df = spark.createDataFrame(rows, "s string, x double, i int").repartition(6)
    for n in (1, 37, 700, 4999, 6000):
        got = first_rows(df, n).collect()
        want = df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n).collect()
        assert multiset(got) == multiset(want)


def test_sketch_quartiles_rank_error(spark):
    from playmart.plans.analytics import tempo_quartiles_approx

    rng = random.Random(11)
    values = [round(rng.uniform(40, 220), 3) for _ in range(20000)] + [float("nan"), None, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "tempo double")
    r = tempo_quartiles_approx(df).first()
    clean = sorted(v for v in values if v is not None and v == v)
    n = len(clean)
    assert r.n == n and r.min_tempo == clean[0] and r.max_tempo == clean[-1]
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert q in clean
        lo = clean.index(q)
        hi = n - 1 - clean[::-1].index(q)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_exact_quantiles_with_many_buckets(spark):
    rng = random.Random(5)
    values = [rng.gauss(120, 30) for _ in range(4000)] + [90.0] * 700
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.01, 0.33, 0.5, 0.99], buckets=2, max_per_bucket=50)
    assert np.allclose(got, [brute(values, p) for p in (0.01, 0.33, 0.5, 0.99)], atol=1e-9)


def _sort_key(row):
    """Ascending, NULLs first, NaN above every number: the dedup order."""
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float) and v != v:
            out.append((2, 0))
        else:
            out.append((1, v))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.sampled_from([1.5, -2.0, 0.0, float("nan")])),
        st.one_of(st.none(), st.sampled_from(["x", "y", "Y", ""])),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    min_size=1, max_size=40,
))
def test_first_row_per_key_matches_brute_force(spark, rows):
    from playmart.operators.dedup import first_row_per_key

    df = spark.createDataFrame(rows, "id string, x double, s string, n int").repartition(3)
    got = first_row_per_key(df, ["id"]).collect()
    want = {}
    for r in rows:
        best = want.get(r[0])
        if best is None or _sort_key(r[1:]) < _sort_key(best[1:]):
            want[r[0]] = r
    assert multiset(got) == multiset(want.values())
