"""Loading source files into fixed-schema raw tables.

Each source is read with a declared schema (CSV: all text, then typed by
name; Parquet: the raw table's types under the file's own names), its header names are normalised,
and it is conformed by column name to the raw table's schema, then
replaces that table. A rerun gives the same tables.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmart.sources.csv_records import NULL_TOKENS, read_csv
from playmart.sources.schemas import BATCH_SOURCES, RAW_SCHEMAS
from playmart.sources.swapped import replace_table


def normalize_header(name: str) -> str:
    """Trim, lower-case, map every character outside [a-z0-9_] to '_',
    collapse runs of '_' and strip outer '_'.

    'Track Name' -> 'track_name', 'danceability_%' -> 'danceability',
    '_track_' -> 'track'.
    """
    text = re.sub(r"[^a-z0-9_]", "_", name.strip().lower())
    return re.sub(r"_+", "_", text).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header; two that collide raise."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, typed; absent ones become typed NULLs.

    Text columns are cast with `try_cast`, so junk becomes NULL rather than
    failing the load.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, fmt: str = "parquet", encoding: str = "UTF-8",
                null_tokens: Sequence[str] = NULL_TOKENS, declared: StructType | None = None) -> DataFrame:
    """Read one source file with a declared schema.

    CSV is read as text under its own header names, with `ISO-8859-1` for
    Latin-1 files and NULL for the given tokens (see `csv_records`).
    Parquet columns get the types that `declared` has for their normalised
    names; a file that cannot be read as these fails.
    """
    if fmt == "csv":
        return read_csv(spark, path, encoding, null_tokens)
    files = spark.read.parquet(path)
    if declared is None:
        return files
    types = {f.name: f.dataType for f in declared.fields}
    own = [StructField(f.name, types.get(normalize_header(f.name), f.dataType)) for f in files.schema.fields]
    return spark.read.schema(StructType(own)).parquet(path)


def load_one(spark: SparkSession, name: str, path: str, target: str, **options) -> tuple[int, str, str | None]:
    """Load source `name` from `path` into the raw table at `target`.

    `options` are those of `read_source`. The table is replaced in one step
    once all of it is written (see `swapped`). Returns (rows written, status,
    error).
    """
    try:
        df = read_source(spark, path, declared=RAW_SCHEMAS[name], **options)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return 0, "missing", None
        return 0, "failed", str(exc)
    try:
        typed = conform(normalize_columns(df), RAW_SCHEMAS[name])
        return replace_table(typed, target), "loaded", None
    except Exception as exc:
        return 0, "failed", str(exc)


def load_raw_tables(
    spark: SparkSession,
    source_paths: dict[str, str],
    targets: dict[str, str],
    fmt: str = "parquet",
    sources: Sequence[str] = BATCH_SOURCES,
    options: dict[str, dict] | None = None,
) -> DataFrame:
    """Load each source into its raw table; one failure does not stop the rest.

    `options` holds what differs for a source, such as
    `{"chart_entries": {"fmt": "csv", "encoding": "ISO-8859-1"}}`.

    Returns `(table_name, rows, status, error)` with status 'loaded', 'missing'
    (the table is left untouched) or 'failed', and the error's text.
    """
    report = [(name, *load_one(spark, name, source_paths[name], targets[name], **{"fmt": fmt, **(options or {}).get(name, {})}))
              for name in sources]
    return spark.createDataFrame(report, "table_name string, rows bigint, status string, error string")
