"""Raw loading and the hourly batch."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, multiset
from playmart.plans import publish
from playmart.session import RECOMMENDED
from playmart.sources import loader
from playmart.sources.layers import bucket_count, materialize, read_layer
from playmart.sources.schemas import BATCH_SOURCES
from playmart.sources.csv_records import read_csv
from playmart.sources.swapped import read_current, replace_table
from playmart.sources.tables import table_path


def test_load_reports_missing_and_failed_and_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="load-")
    src = data_dir("sf0.001")
    paths = {n: table_path(src, n) for n in BATCH_SOURCES}
    paths["artist_meta"] = os.path.join(base, "nowhere.parquet")
    bad = os.path.join(base, "bad.parquet")
    with open(bad, "w") as fh:
        fh.write("not parquet")  # made-up broken file for the test
    paths["chart_entries"] = bad
    targets = {n: os.path.join(base, "raw", n) for n in BATCH_SOURCES}
    first = {r.table_name: (r.rows, r.status) for r in loader.load_raw_tables(spark, paths, targets).collect()}
    second = {r.table_name: (r.rows, r.status) for r in loader.load_raw_tables(spark, paths, targets).collect()}
    assert first == second
    assert first["artist_meta"] == (0, "missing") and first["chart_entries"] == (0, "failed")
    want = spark.read.parquet(paths["catalog_tracks"]).count()
    assert first["catalog_tracks"] == (want, "loaded")
    assert read_current(spark, targets["catalog_tracks"]).count() == want
    assert not os.path.exists(targets["artist_meta"])


def test_csv_headers_are_normalised_and_conformed(spark, tmp_path):
    csv = tmp_path / "artists.csv"
    # Made-up artist rows with messy headers and a junk count.
    csv.write_text("ID, Followers ,Genres,NAME,Popularity\nid1,12,\"['pop']\",Abba,50\nid2,x,[],Solo,\n")
    df = loader.read_source(spark, str(csv), fmt="csv")
    from playmart.sources.schemas import ARTIST_META

    typed = loader.conform(loader.normalize_columns(df), ARTIST_META)
    assert typed.schema == ARTIST_META
    rows = sorted(typed.collect())
    assert rows[0].followers == 12 and rows[1].followers is None and rows[0].genres == "['pop']"


def test_colliding_headers_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`Track Name` int, `track_name` int")
    with pytest.raises(ValueError):
        loader.normalize_columns(df)


def test_hourly_refresh_runs_every_step(spark):
    folder = data_dir("sf0.001")
    log = publish.hourly_batch_refresh(spark, folder, raw_min_rows=1, staging_min_rows=1, marts_min_rows=1).collect()
    steps = [r.step for r in log]
    assert steps[:5] == [f"load:{n}" for n in BATCH_SOURCES]
    assert all(r.status in ("ok", "skipped") for r in log)
    assert steps[-2:] == ["features", "score"]
    stopped = publish.hourly_batch_refresh(spark, folder).collect()
    assert stopped[-1].step == "gate:raw" and stopped[-1].status == "failed"


def test_materialize_view_and_table(spark, tmp_path):
    df = spark.range(3)
    assert materialize(df, "staging", "numbers", kind="view") == "staging__numbers"
    assert read_layer(spark, "staging", "numbers").count() == 3
    materialize(df, "marts", "numbers", path=str(tmp_path / "numbers"))
    materialize(spark.range(5), "marts", "numbers", path=str(tmp_path / "numbers"))
    assert read_layer(spark, "marts", "numbers").count() == 5


def test_bucketed_marts_join_without_shuffle(spark):
    from playmart.plans import features
    from playmart.workspace import workspace

    folder = data_dir("sf0.001")
    publish.build_star_schema(spark, folder)
    dim, fact = publish.published_marts(spark, workspace(spark, folder))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = features.feature_store(dim, fact)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_jdbc_overwrite_and_partitioned_read(spark, tmp_path):
    """Against an embedded Derby database, which lives inside this process."""
    from playmart.sources.jdbc import overwrite_jdbc_table, read_jdbc_table

    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.range(100).selectExpr("cast(id as int) as id", "cast(id * 2 as int) as v")
    overwrite_jdbc_table(df, url, "TRACKS", props, keep_ddl=False)
    overwrite_jdbc_table(df.limit(10), url, "TRACKS", props, keep_ddl=True)
    back = read_jdbc_table(spark, url, "TRACKS", props, partition_column="ID", lower_bound=0, upper_bound=10, num_partitions=3)
    assert back.count() == 10 and back.rdd.getNumPartitions() == 3
    assert sorted(r[1] for r in back.select("id", "v").collect()) == [2 * i for i in range(10)]


def test_each_source_has_its_own_format_and_encoding(spark, tmp_path):
    # Made-up artist rows; one file is Latin-1 text, the other UTF-8.
    for name, encoding in (("artist_meta", "ISO-8859-1"), ("genre_tracks", "UTF-8")):
        (tmp_path / f"{name}.csv").write_bytes("ID,Name,track_name\n1,Björk,Jóga\n".encode(encoding))
    spark.range(1).selectExpr("'x' AS id", "'not a number' AS popularity").write.parquet(str(tmp_path / "history_tracks"))
    names = ["artist_meta", "genre_tracks", "history_tracks"]
    csv = {n: {"fmt": "csv", "encoding": e} for n, e in (("artist_meta", "ISO-8859-1"), ("genre_tracks", "UTF-8"))}
    paths = {n: str(tmp_path / (f"{n}.csv" if n in csv else n)) for n in names}
    targets = {n: str(tmp_path / "raw" / n) for n in names}
    report = {r.table_name: r for r in loader.load_raw_tables(spark, paths, targets, sources=names, options=csv).collect()}
    assert [report[n].status for n in names] == ["loaded", "loaded", "failed"]
    assert report["history_tracks"].error and report["artist_meta"].error is None
    assert read_current(spark, targets["artist_meta"]).first()["name"] == "Björk"
    assert read_current(spark, targets["genre_tracks"]).first().track_name == "Jóga"


@pytest.mark.parametrize("encoding,newline", [("UTF-8", "\n"), ("ISO-8859-1", "\r\n")])
def test_csv_fields_survive_block_borders(spark, tmp_path, encoding, newline):
    """Made-up fields with line breaks, quotes and blanks, in a file read by many tasks."""
    odd = ["plain", " outer blanks ", 'say ""hi""', "a,b", "two\nlines", "\n\n", "é", "back\\slash", 'ends with ""', "null", "", "NaN ", "cr\rinside"]
    fields = [(str(i), odd[i % len(odd)] + ("\n" * (i % 3) + "x" * (i % 40) if i % 5 == 0 else "")) for i in range(3000)]
    lines = ["id,name", *(f'{i},"{t}"' if i % 2 or set(t) & set(',"\n\r') else f"{i},{t}" for i, t in ((int(i), t) for i, t in fields))]
    (tmp_path / "x.csv").write_bytes((newline.join(lines) + newline).encode(encoding))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r["id"]: r["name"] for r in read_csv(spark, str(tmp_path / "x.csv"), encoding).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: None if t in ("null", "") else t.replace('""', '"') for i, t in fields}


def test_a_load_that_fails_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert replace_table(spark.range(40), path) == 40
    failing = spark.range(100).selectExpr("if(id = 77, raise_error('made-up damage'), id) as id")
    with pytest.raises(Exception, match="made-up damage"):
        replace_table(failing, path)
    assert read_current(spark, path).count() == 40
    assert replace_table(read_current(spark, path).where("id < 5"), path) == 5
    assert read_current(spark, path).count() == 5


def test_guarded_load_sets_rows_aside(spark):
    folder = data_dir("odd")
    aside = publish.guarded_catalog_load(spark, folder)
    rows = spark.read.parquet(table_path(folder, "catalog_tracks")).collect()
    limits = {"danceability": (0, 1), "energy": (0, 1), "tempo": (40, 250), "loudness": (-60, 5)}
    expected = []
    for r in rows:
        bad = [c for c in ("id", "name") if r[c] is None] + [c for c, (a, b) in limits.items() if r[c] is not None and not a <= r[c] <= b]
        if bad:
            expected.append((r["id"], r["name"], ",".join(bad)))
    assert multiset(aside.collect()) == multiset(expected) and 0 < len(expected) < len(rows)


def test_bucket_count_follows_the_rows():
    assert [bucket_count(n, 100) for n in (0, 1, 100, 101, 200, 201, 400, 401, 40_000)] == [1, 1, 1, 2, 2, 4, 4, 8, 512]


def test_marts_of_different_sizes_join_without_a_shuffle(spark, tmp_path):
    for name, rows, buckets in (("small_side", 100, 2), ("grown_side", 1000, 8)):
        df = spark.range(rows).select(F.concat(F.lit("t"), "id").alias("track_id"), F.col("id").alias(name))
        materialize(df, "marts", name, path=str(tmp_path / name), bucket_by="track_id", buckets=buckets)
    merging = "spark.sql.bucketing.coalesceBucketsInJoin.enabled"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", merging: RECOMMENDED[merging]}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = read_layer(spark, "marts", "small_side").join(read_layer(spark, "marts", "grown_side"), "track_id")
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            joined.explain()
        assert joined.count() == 100 and "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
