"""CSV exports as they are: quoted line breaks, any encoding, NULL tokens.

Spark reads a CSV file with line breaks inside fields in one task. Here the
file is read as lines by many tasks. A line begins a record when the quotes
before it in the file are even in number: they are counted per line and per
block, so no task needs the text before its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Texts that data tools write or read as a missing value; the first is the empty field.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
               "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """Column names in the first line of the CSV file or files at `path`."""
    return spark.read.options(**FORMAT, header=True, encoding=encoding, inferSchema=False).csv(path).columns


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """(record): the text of every record without its line end, headers left out.

    Lines end with a line feed, with or without a carriage return before it.
    Quotes inside fields are doubled. Empty lines are no records.
    """
    utf8 = encoding.upper() in ("UTF-8", "UTF8")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        (F.col("value") if utf8 else F.decode(F.col("value").cast("binary"), encoding)).alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    lines = lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Blocks are numbered by their first byte; one row each.
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("held")).select(
        "file", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    lines = (lines.join(blocks, ["file", "block"])
             .withColumn("ahead", F.col("ahead") + F.sum("quotes").over(in_block) - F.col("quotes"))
             .withColumn("begins", F.when(F.col("ahead") % 2 == 0, F.col("at"))))
    # The rest of a record that began in an earlier block belongs to the last beginning there.
    earlier = lines.groupBy("file", "block").agg(F.max("begins").alias("begins")).select(
        "file", "block", F.last("begins", ignorenulls=True).over(before).alias("open"))
    header = (F.col("block") == 0) & (F.min("at").over(Window.partitionBy("file", "block")) == F.col("record"))
    lines = (lines.withColumn("record", F.last("begins", ignorenulls=True).over(in_block)).join(earlier, ["file", "block"])
             .withColumn("record", F.coalesce("record", "open")).withColumn("header", header))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "at", "line"))), lambda x: x["line"]), "\n")
    return (lines.groupBy("file", "record").agg(text.alias("text"), F.bool_or("header").alias("header")).where("not header")
            .select(F.regexp_replace("text", "\r$", "").alias("record")).where("record != ''"))


def read_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The records at `path` as text columns under the names of the header.

    A field that is exactly one of `null_tokens`, quoted or not, is NULL in
    every column; all others keep their blanks, case and line breaks.
    """
    names = csv_header(spark, path, encoding)
    columns = [f"c{i}" for i in range(len(names))]
    fields = csv_records(spark, path, encoding).select(F.from_csv("record", ", ".join(f"{c} string" for c in columns), FORMAT).alias("f"))
    return fields.select(*(F.when(~F.col(f"f.{c}").isin(*null_tokens), F.col(f"f.{c}")).alias(n) for c, n in zip(columns, names)))
