import math
import os
import sys
import tempfile
import time

# Collected timestamps are converted with the process's local zone; pin it
# so that comparisons with SQL results (in UTC) are like for like.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of one test scale under $TEST_DATA_DIR (e.g. 'sf0.01', 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("playmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="playmart-warehouse-"))
        .config(
            "spark.driver.extraJavaOptions",
            "-Dderby.stream.error.file=" + os.path.join(tempfile.mkdtemp(prefix="playmart-derby-"), "derby.log"),
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-test-"))
    yield session
    session.stop()


def normalise(value, digits=9):
    """Comparable form of one cell: floats rounded, NaN and NULL distinct."""
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, digits))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", round(float(value), digits))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalise(v, digits) for v in value))
    if hasattr(value, "isoformat"):
        if hasattr(value, "tzinfo") and value.tzinfo is not None:
            value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return ("time", value.isoformat())
    return ("val", value)


def multiset(rows):
    out = {}
    for r in rows:
        key = tuple(normalise(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out
