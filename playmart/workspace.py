"""Where jobs keep the tables, checkpoints and models they write.

A cluster names one shared folder in `spark.checkpoint.dir`; every job writes
under it, never to a machine-local folder. Only a local-mode session without
that setting gets a fresh private folder, which is then also made its
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions if unset)."""
    sc = spark.sparkContext
    root = (
        sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="playmart-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def workspace(spark: SparkSession, source_root: str) -> str:
    """Private warehouse folder for the data read from `source_root`.

    Tables built from different source folders never overwrite each other.
    """
    # A URI names the same folder from everywhere; only plain paths are made absolute.
    source = source_root if "://" in source_root or source_root.startswith("file:") else os.path.abspath(source_root)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return _join(checkpoint_root(spark), "playmart", tag)


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/"), *[p.strip("/") for p in rest]])


def layer_path(base: str, layer: str, table: str) -> str:
    """Path of `table` in warehouse layer `layer` (raw, staging, marts, ml)."""
    return _join(base, layer, table)
