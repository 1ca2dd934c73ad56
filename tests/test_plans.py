"""Physical plans: no Python UDFs, no cartesian products, pruned scans."""

import pytest

from conftest import data_dir
from playmart.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "dim_track", "dim_artist", "fact_streams", "artist_play_totals", "genre_daily_plays",
    "rolling_30d_plays", "trending_tracks_named", "merged_catalogues", "parse_play_messages",
])
def test_no_udf_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_is_pruned_and_filtered(spark):
    df = jobs.best_genre_per_track(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(track_id)" in text
    assert "ReadSchema: struct<track_id:string,track_popularity:int,artist_genres:string>" in text


def test_dedup_is_partial_aggregate(spark):
    text = plan_text(jobs.clean_main_catalog(spark, data_dir("sf0.001")))
    assert "partial_min" in text and "Window" not in text


def test_top_k_is_take_ordered(spark):
    text = plan_text(jobs.trending_tracks(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


READ_ONLY_JOBS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and getattr(getattr(jobs, name), "__code__", None) is not None
    and getattr(jobs, name).__code__.co_varnames[:2] == ("spark", "source_root")
)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_every_batch_job_stays_in_the_jvm(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in text, name
