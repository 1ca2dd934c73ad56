"""Training corpus from raw documents: filter, deduplicate, clean, encode.

STAGES names the steps in order. Each takes (spark, docs, source) and returns
a DataFrame; all but the last return the columns of the documents table. run()
writes every stage's result to the shared folder and starts the next one from
those files, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, decontaminate, personal_data, shingle_join, toxicity
from playmart.llm.scratch import written


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return toxicity.acceptable_documents(docs, spark.read.parquet(f"{source}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return shingle_join.one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return bpe.encode_texts(docs, bpe.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents table of `source`."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source), f"stage-{name}")
    return docs
