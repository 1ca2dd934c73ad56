"""Documents into even shards, equal texts together.

Groups of equal texts are packed by size, the largest first, each into the
fullest shard that still has room for all of it; documents without copies come
last and fill the gaps. Groups of one size are interchangeable, so the plan
needs the number of documents per group size only. A group is split when it is
larger than a shard, or when no shard has room for it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.scratch import written

SHARDS = 24


def pack(sizes: dict[int, int], quotas: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(members, low, high, shard, slot_shift): where the documents low to high - 1 of each group size go.

    `sizes` holds the number of documents in groups of so many members, which
    lie group after group; the quotas add up to all documents.
    """
    free, plan = list(quotas), []
    for members in sorted(sizes, reverse=True):
        at, end = 0, sizes[members]
        while at < end:
            rest = members - at % members
            fitting = [s for s, room in enumerate(free) if room >= rest]
            if fitting:
                shard = min(fitting, key=free.__getitem__)
                n = rest if rest < members else min(end - at, free[shard] // members * members)
            else:
                shard = max(range(len(free)), key=free.__getitem__)
                n = free[shard]
            plan.append((members, at, at + n, shard, quotas[shard] - free[shard] - at))
            free[shard] -= n
            at += n
    return plan


def place_in_order(df: DataFrame, group: str, *order: str) -> tuple[DataFrame, dict[int, int]]:
    """Adds `place`, each row's position from 0 within its group in the given order; also the groups' sizes.

    Rows are sorted over many tasks and numbered from the counts of the tasks
    before, so no group has to fit in one task.
    """
    numbered = written(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                       .withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    heads = (numbered.groupBy(part.alias("part"), group).agg(F.count("*").alias("n"), F.min("at").alias("first"))
             .orderBy("part", group).collect())
    sizes: dict[int, int] = {}
    before = []
    for r in heads:
        before.append((r["part"], r[group], sizes.get(r[group], 0) - r["first"]))
        sizes[r[group]] = sizes.get(r[group], 0) + r["n"]
    shift = df.sparkSession.createDataFrame(before, f"part long, {group} long, shift long")
    return (numbered.withColumn("part", part).join(F.broadcast(shift), ["part", group])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")), sizes


def even_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every row of docs on a shard, counts at most one apart.

    `size` is the text's UTF-8 bytes plus 8 for the id; NULL texts count as
    empty. Slots number a shard's documents from 0 without gaps. Documents
    with equal texts share a shard unless no shard has room for all of them.
    Columns other than doc_id and text are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    thin = written(docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link")), "documents-thin")
    members = thin.groupBy("link").agg(F.count("*").alias("members"))
    placed, sizes = place_in_order(thin.join(members, "link"), "members", "link", "doc_id", "row_no")
    total = sum(sizes.values())
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    # One row per group size and shard at most, and a few for split groups.
    plan = docs.sparkSession.createDataFrame(pack(sizes, quotas), "members long, low long, high long, shard int, slot_shift long")
    return (placed.join(F.broadcast(plan), "members").where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("slot_shift")).alias("slot")))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents on 24 shards of equal row counts."""
    return even_shards(spark.read.parquet(f"{source}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
