"""Jobs that publish warehouse tables: raw load, staging, marts, features,
and the hourly batch that runs them in order behind quality gates.

Tables are written under the session's warehouse folder for the source
(`playmart.workspace`), one Parquet table per model, replaced on each run.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.topk import first_rows
from playmart.plans import features, marts, staging
from playmart.plans.jobs import Models
from playmart.quality.rules import gate_passes, validate
from playmart.quality.suites import marts_fact_suite, raw_tracks_suite, staging_tracks_suite
from playmart.sources import loader
from playmart.sources.layers import bucket_count, materialize, read_layer
from playmart.sources.schemas import BATCH_SOURCES
from playmart.sources.swapped import read_current, replace_table
from playmart.sources.tables import Sources, table_path
from playmart.workspace import layer_path, workspace


def _write(df: DataFrame, path: str) -> int:
    """Replace the table at `path` with `df`; returns the rows written.

    The count is read back from the written files, which Parquet answers
    from its footers without scanning the data.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def raw_catalog_load(spark: SparkSession, source_root: str) -> DataFrame:
    """Load the five batch sources into the raw layer; rows and status per source."""
    base = workspace(spark, source_root)
    return loader.load_raw_tables(
        spark,
        {n: table_path(source_root, n) for n in BATCH_SOURCES},
        {n: layer_path(base, "raw", n) for n in BATCH_SOURCES},
    ).drop("error")


def loaded_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, id, name, null_columns): every row of the raw tables at `paths`, for comparison with their source."""
    labels = {"genre_tracks": ("track_id", "track_name"), "chart_entries": ("isrc", "track")}
    parts = []
    for table, path in paths.items():
        df = read_current(spark, path)
        key, name = labels.get(table, ("id", "name"))
        missing = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col(name).alias("name"), missing.alias("null_columns")))
    return functools.reduce(DataFrame.unionByName, parts)


def guarded_catalog_load(spark: SparkSession, source_root: str) -> DataFrame:
    """Load the main catalogue without the rows that break its rules; those, with the columns at fault, are returned.

    Both the raw table and the quarantine table are replaced in one step each,
    the quarantine first, so a run that dies leaves a complete raw table. An
    audio value may be NULL but not NaN; an id and a name may be blank.
    """
    bounds = {"danceability": (0, 1), "energy": (0, 1), "tempo": (40, 250), "loudness": (-60, 5)}
    broken = [F.when(F.col(c).isNull(), c) for c in ("id", "name")]
    # NaN is above every number, so it is out of bounds too.
    broken += [F.when(~F.col(c).between(*bounds[c]), c) for c in bounds]
    judged = Sources(spark, source_root).catalog_tracks.withColumn("broken", F.concat_ws(",", *broken))
    base = workspace(spark, source_root)
    quarantine = layer_path(base, "quarantine", "catalog_tracks")
    replace_table(judged.where("broken != ''"), quarantine)
    replace_table(judged.where("broken = ''").drop("broken"), layer_path(base, "raw", "guarded_catalog_tracks"))
    return read_current(spark, quarantine).select("id", "name", "broken")


def capped_catalog_load(spark: SparkSession, source_root: str, n: int = 300_000) -> DataFrame:
    """The first `n` main-catalogue rows by all columns (NULLs first), repeats
    kept; identical on every run (see `operators.topk.first_rows`)."""
    return first_rows(Sources(spark, source_root).catalog_tracks, n)


def enrich_tracks(spark: SparkSession, source_root: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Build and overwrite the staging `tracks_enriched` table; returns it."""
    m = Models(spark, source_root)
    enriched = staging.enrich_tracks(m.src.catalog_tracks, m.src.history_tracks, loaded_at)
    path = layer_path(workspace(spark, source_root), "staging", "tracks_enriched")
    _write(enriched, path)
    return spark.read.parquet(path)


def feature_store(spark: SparkSession, source_root: str) -> DataFrame:
    """Build and overwrite the `feature_store` table; returns it."""
    path = layer_path(workspace(spark, source_root), "ml", "feature_store")
    _write(Models(spark, source_root).feature_store, path)
    return spark.read.parquet(path)


def catalog_layer(base: str, layer: str) -> str:
    """Catalog database of one warehouse layer: one per warehouse folder, so
    tables built from different sources never replace each other."""
    return f"{layer}_{base.rstrip('/').rsplit('/', 1)[-1]}"


# Published marts joined on track_id downstream, bucketed alike so those
# joins need no shuffle.
TRACK_BUCKETED = ("dim_track", "fact_streams")


def build_marts(spark: SparkSession, enriched: DataFrame, src: Sources, base: str, buckets: int | None = None) -> list[tuple[str, str, int]]:
    """Publish the staging views and write the marts; returns (layer, table, rows).

    The dimension and the fact are separate writes, each with its own chart
    match. `dim_track` and `fact_streams` are catalog tables bucketed by
    track_id, into as many buckets as the number of enriched tracks asks for
    unless `buckets` is given.
    """
    buckets = buckets or bucket_count(enriched.count())  # from the footers of the staged table
    staged_chart = staging.staged_chart_entries(src.chart_entries)
    staged_genre = staging.staged_genre_tracks(src.genre_tracks)
    staging.stg_tracks(enriched).createOrReplaceTempView("stg_tracks_enriched")
    staged_chart.createOrReplaceTempView("stg_streams_2024")
    staged_genre.createOrReplaceTempView("stg_global")
    matched = marts.chart_matched(enriched, staged_chart)
    matched.createOrReplaceTempView("int_tracks_with_popularity")
    built = {
        "dim_track": marts.dim_track(matched, marts.best_genre_per_track(staged_genre)),
        "dim_artist": marts.dim_artist(enriched, src.artist_meta),
        "dim_date": marts.dim_date(spark),
        "dim_platform": marts.dim_platform(staged_chart),
        "fact_streams": marts.fact_streams(matched),
    }
    out = []
    for name, df in built.items():
        path = layer_path(base, "marts", name)
        if name in TRACK_BUCKETED:
            database = catalog_layer(base, "marts")
            table = materialize(
                df, database, name, path=path, bucket_by="track_id", buckets=buckets,
                database_location=layer_path(base, "catalog", database),
            )
            rows = spark.table(table).count()
        else:
            rows = _write(df, path)
        out.append(("marts", name, rows))
    return out


def published_marts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The published (dim_track, fact_streams), read through the catalog so
    their bucketing is known to the planner."""
    layer = catalog_layer(base, "marts")
    return read_layer(spark, layer, "dim_track"), read_layer(spark, layer, "fact_streams")


def build_star_schema(spark: SparkSession, source_root: str) -> DataFrame:
    """Staging views and the star-schema marts in one run; rows per table."""
    base = workspace(spark, source_root)
    src = Sources(spark, source_root)
    enriched_path = layer_path(base, "staging", "tracks_enriched")
    rows = _write(staging.enrich_tracks(src.catalog_tracks, src.history_tracks), enriched_path)
    report = [("staging", "tracks_enriched", rows)]
    report += build_marts(spark, spark.read.parquet(enriched_path), src, base)
    return spark.createDataFrame(report, "layer string, table_name string, rows bigint")


def hourly_batch_refresh(
    spark: SparkSession,
    source_root: str,
    raw_min_rows: int = 100_000,
    staging_min_rows: int = 100_000,
    marts_min_rows: int = 1_000,
) -> DataFrame:
    """Load, gate, enrich, gate, build marts, gate, features, score — in order.

    Stops at the first failed load or gate. Returns one row per step run:
    `(step, status, rows)` with status 'ok', 'failed' or 'skipped'.
    """
    from playmart.ml import scoring

    base = workspace(spark, source_root)
    log: list[tuple[str, str, int | None]] = []

    def finish():
        return spark.createDataFrame(log, "step string, status string, rows bigint")

    raw_paths = {n: layer_path(base, "raw", n) for n in BATCH_SOURCES}
    report = loader.load_raw_tables(spark, {n: table_path(source_root, n) for n in BATCH_SOURCES}, raw_paths).collect()
    for r in report:
        log.append((f"load:{r['table_name']}", "ok" if r["status"] == "loaded" else "failed", r["rows"]))
    if any(r["status"] != "loaded" for r in report):
        return finish()

    raw = RawLayer(spark, raw_paths)
    if not _gate(log, "gate:raw", validate(raw.catalog_tracks, raw_tracks_suite(raw_min_rows))):
        return finish()

    enriched_path = layer_path(base, "staging", "tracks_enriched")
    log.append(("enrich", "ok", _write(staging.enrich_tracks(raw.catalog_tracks, raw.history_tracks), enriched_path)))
    enriched = spark.read.parquet(enriched_path)
    if not _gate(log, "gate:staging", validate(enriched, staging_tracks_suite(staging_min_rows))):
        return finish()

    for layer, name, rows in build_marts(spark, enriched, raw, base):
        log.append((f"build:{name}", "ok", rows))
    dim, fact = published_marts(spark, base)
    if not _gate(log, "gate:marts", validate(fact, marts_fact_suite(marts_min_rows))):
        return finish()

    feature_path = layer_path(base, "ml", "feature_store")
    log.append(("features", "ok", _write(features.feature_store(dim, fact), feature_path)))
    scored = scoring.score_and_write(spark, spark.read.parquet(feature_path), base)
    log.append(("score", "ok" if scored is not None else "skipped", scored))
    return finish()


def _gate(log, step: str, results: DataFrame) -> bool:
    ok = gate_passes(results)
    log.append((step, "ok" if ok else "failed", None))
    return ok


class RawLayer(Sources):
    """The raw tables as loaded into the warehouse, in the `Sources` interface."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        super().__init__(spark, "")
        self.paths = paths

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("paths", {}):
            return read_current(self.spark, self.paths[name])
        raise AttributeError(name)
