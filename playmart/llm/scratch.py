"""Shared-folder tables that cut lineage, and fixed-size membership filters."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.workspace import checkpoint_root

FILTER_CHUNKS = 4096


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the shared folder and read it back.

    Later steps start from these files, so a lost executor never repeats the
    work before them and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(StructType.fromJson(df.schema.jsonValue())).parquet(path)


def membership_filter(df: DataFrame, column: str, bits: int = 27):
    """Broadcast bitmap of 2**bits cells that holds every 64-bit value of `column`.

    Its size is fixed whatever the number of values (16 MB at 27 bits), so it
    is safe to broadcast. It answers "surely absent" or "perhaps present": a
    fuller bitmap lets more rows through to the exact step that follows and
    never changes a result.
    """
    cells = (1 << bits) // FILTER_CHUNKS

    def fill(batches):
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            cell = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)
            chunk = (cell // np.uint64(cells)).astype(np.int64)
            order = np.argsort(chunk, kind="stable")
            cell, chunk = (cell % np.uint64(cells)).astype(np.int64)[order], chunk[order]
            edges = np.flatnonzero(np.diff(chunk, prepend=-1))
            for lo, hi in zip(edges, [*edges[1:], len(chunk)]):
                chunks.setdefault(int(chunk[lo]), np.zeros(cells, bool))[cell[lo:hi]] = True
        if chunks:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(chunks), pa.int32()), pa.array([np.packbits(v).tobytes() for v in chunks.values()], pa.binary())],
                ["chunk", "bitmap"])

    rows = (df.select(F.col(column).cast("long").alias("v")).where("v is not null")
            .repartition(F.shiftrightunsigned("v", 64 - 12)).mapInArrow(fill, "chunk int, bitmap binary").collect())
    table = np.zeros((FILTER_CHUNKS, cells // 8), np.uint8)
    for chunk_no, bitmap in rows:
        table[chunk_no] |= np.frombuffer(bytes(bitmap), np.uint8)
    return df.sparkSession.sparkContext.broadcast((bits, table.reshape(-1)))


def perhaps_in(filter_value: tuple[int, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Boolean mask of the 64-bit values that may be in the filter."""
    bits, table = filter_value
    cell = values.view(np.uint64) >> np.uint64(64 - bits)
    return (table[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1
