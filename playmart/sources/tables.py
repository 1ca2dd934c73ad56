"""Readers for the raw tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under folder `root` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table `name` from `root` with its declared schema.

    Column pruning and filters applied later reach the Parquet scan, so a
    query that needs two columns reads two columns.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class Sources:
    """The raw tables of one data folder, read lazily and on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
