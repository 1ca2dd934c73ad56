"""A versioned model registry on plain storage.

Each saved model lives at `<root>/<name>/<version>/model` (an MLlib
`PipelineModel`) with a one-row metadata table beside it (`meta`: version,
parameters, row counts, metrics, class list). An append-only index table
`<root>/_index` records every version, so finding the latest one is a small
aggregate, not a directory listing.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A fresh version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"v{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def save_model(spark: SparkSession, root: str, name: str, model: PipelineModel, meta: dict) -> str:
    """Save `model` with `meta` under a new version; returns the version."""
    version = new_version()
    path = f"{root}/{name}/{version}"
    model.write().overwrite().save(f"{path}/model")
    record = {"name": name, "version": version, "path": path, "meta": json.dumps(meta, sort_keys=True)}
    spark.createDataFrame([record]).select("name", "version", "path", "meta").write.mode("overwrite").json(f"{path}/meta")
    spark.createDataFrame([record]).select("name", "version", "path").write.mode("append").json(f"{root}/_index")
    return version


def latest(spark: SparkSession, root: str, name: str) -> dict | None:
    """`{"version", "path", "meta"}` of the newest version of `name`, or None."""
    try:
        index = spark.read.schema("name string, version string, path string").json(f"{root}/_index")
        row = index.filter(F.col("name") == name).agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    if row is None or row["version"] is None:
        return None
    meta_row = spark.read.schema("name string, version string, path string, meta string").json(f"{row['path']}/meta").first()
    return {"version": row["version"], "path": row["path"], "meta": json.loads(meta_row["meta"])}


def load_model(path: str) -> PipelineModel:
    """Load the pipeline saved under a version path."""
    return PipelineModel.load(f"{path}/model")
