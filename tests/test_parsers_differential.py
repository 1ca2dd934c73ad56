"""The Spark parsers agree with the SQL statements of the same rules on
generated text (dates, counts, event times)."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import multiset
from playmart.functions import event_instant, parse_count, parse_rounded_int, release_day, release_year
from playmart.plans import reference_sql as ref
from pyspark.sql import functions as F

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits, digits, digits),
    st.builds(lambda y, m: f"{y}-{m}", digits, digits),
    digits,
    st.sampled_from(["0000", "1999-02-30", "2020-13-01", "unknown", "", "2020-02-29", "2021-02-29", "1999-07"]),
    st.text(alphabet="0123456789-/ xT", max_size=11),
)
count_like = st.one_of(
    st.builds(lambda a, b: f"{a},{b}", digits, digits),
    st.builds(lambda a, b: f"{a}.{b}", digits, digits),
    digits,
    st.sampled_from(["", "n/a", "1,234,567", "2.5", "3.5", "-7", " 12", "1e3", "99999999999999999999"]),
)
time_like = st.one_of(
    st.builds(
        lambda d, h, z: f"2026-01-{d:02d}{h}{z}",
        st.integers(1, 28),
        st.sampled_from(["T00:01:28.542776", " 10:00:00", "T23:59:59", "T12:00"]),
        st.sampled_from(["", "Z", "+00:00", "-05:30", "+0200"]),
    ),
    st.sampled_from(["junk", "", "2026-13-01T00:00:00Z"]),
)


def duck_values(expr_sql, values):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t (i INTEGER, x VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return con.execute(f"SELECT i, {expr_sql} FROM t").fetchall()


def spark_values(spark, fn, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, x string")
    return [tuple(r) for r in df.select("i", fn(F.col("x"))).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=30))
def test_release_dates_agree(spark, values):
    assert multiset(spark_values(spark, release_day, values)) == multiset(duck_values(ref._release_day("x"), values))
    assert multiset(spark_values(spark, release_year, values)) == multiset(duck_values(ref._release_year("x"), values))


@settings(max_examples=20, deadline=None)
@given(st.lists(count_like, min_size=1, max_size=30))
def test_counts_agree(spark, values):
    big = ref._bigint("x").rsplit(" AS ", 1)[0]
    rounded = ref._rounded("x").rsplit(" AS ", 1)[0]
    assert multiset(spark_values(spark, parse_count, values)) == multiset(duck_values(big, values))
    assert multiset(spark_values(spark, parse_rounded_int, values)) == multiset(duck_values(rounded, values))


@settings(max_examples=20, deadline=None)
@given(st.lists(time_like, min_size=1, max_size=30))
def test_event_times_agree(spark, values):
    zone = ref._ZONE
    sql = (
        f"make_timestamp(epoch_us(CASE WHEN regexp_matches(trim(x), {zone}) THEN TRY_CAST(trim(x) AS TIMESTAMPTZ) "
        f"ELSE TRY_CAST(trim(x) || 'Z' AS TIMESTAMPTZ) END))"
    )
    assert multiset(spark_values(spark, event_instant, values)) == multiset(duck_values(sql, values))
