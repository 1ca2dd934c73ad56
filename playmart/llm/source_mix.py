"""A training mix of several sources in given proportions, from fixed-length blocks.

The words of each source form one long stream, cut into blocks of equal
length. The mix consists of output shards with equal numbers of slots. Each
shard takes from every source the whole slots due to it and draws the few that
remain at random by weight. A source numbers its slots through all shards, and
a pseudorandom permutation of its blocks says which block a slot holds; past
the last one the same blocks come again. So every block is used equally often,
give or take once, and the mix is the same on every run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.scratch import written

BLOCK_WORDS = 128
SHARD_SLOTS = 8192
# Documents of a source are laid into its stream in groups of about so many.
GROUP_DOCS = 1 << 18
ROUNDS = 12
SEED = 20_250_101
SPACE = r"\s+"  # space and tab to carriage return

PLACE = ("shard", "source", "block", "pass")


def permuted(df: DataFrame, index: str, size: str, key: str, seed: int = SEED) -> DataFrame:
    """df with column `index` under a pseudorandom permutation of 0 to size - 1, one for each key.

    A swap-or-not shuffle: each round pairs index x with (k - x) mod size and
    swaps the two or not. Both decide by the same bit, so the map is one to
    one for any size.
    """
    x, partner = F.col(index), F.col("partner")
    for turn in range(ROUNDS):
        turn = F.lit(seed + turn)
        df = (df.withColumn("partner", F.pmod(F.pmod(F.xxhash64(turn, key), F.col(size)) - x, F.col(size)))
              .withColumn(index, F.when(F.xxhash64(turn, key, F.greatest(x, partner)) > 0, partner).otherwise(x)))
    return df.drop("partner")


def source_targets(sizes: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Adds `target`, the words that the mix should hold of each source.

    `sizes` has one row per source with source_size and weight (above 0). The
    targets add up to `share` (below `repeats`) times all words, by weight.
    None passes `repeats` times its source; the others take up the rest, again
    by weight. The sources are sorted in one task.
    """
    # Sources that reach their limit first come first. The level is words per
    # weight with all sources before at their limits; the first source that
    # stays below its limit sets it for itself and all that follow.
    every = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("limit", F.col("source_size") * F.lit(float(repeats))).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(every))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("limit", "level"))


def word_streams(docs: DataFrame) -> DataFrame:
    """(row_no, doc_id, source, size, start): each document's words and where they begin in its source's stream.

    Words are runs of characters other than space and tab to carriage return;
    NULL texts have none. `source` is "=" and the source's name, "~" for NULL,
    which sorts last. Columns other than doc_id, text and source are left out.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"\S++")), F.lit(0)).cast("long")
    thin = written(docs.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~")).alias("source"),
        size.alias("size"), F.xxhash64("doc_id", "text").alias("name")), "documents-words")
    # A source is summed in groups of documents, so that no task takes all of a large one.
    thin = thin.withColumn("group", F.pmod("name", F.lit(thin.count() // GROUP_DOCS + 1)))
    earlier = Window.unboundedPreceding, -1
    before = F.sum("held").over(Window.partitionBy("source").orderBy("group").rowsBetween(*earlier))
    groups = (thin.groupBy("source", "group").agg(F.sum("size").alias("held"))
              .select("source", "group", F.coalesce(before, F.lit(0)).alias("before")))
    within = F.sum("size").over(Window.partitionBy("source", "group").orderBy("name", "doc_id", "row_no").rowsBetween(*earlier))
    return written(thin.withColumn("within", F.coalesce(within, F.lit(0))).join(groups, ["source", "group"])
                   .select("row_no", "doc_id", "source", "size", (F.col("before") + F.col("within")).alias("start")), "word-streams")


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, repeats: int = 2,
              seed: int = SEED) -> DataFrame:
    """(shard, source, block, pass): the block in every slot of the mix, and how often it came before.

    A slot drawn after a source's last allowed repeat stays empty, so a shard
    can be a few slots short.
    """
    # A source's blocks are full but for the last, hence slots by its blocks and not by words.
    due = (targets.where("target > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
           .withColumn("slots", F.col("target") / F.col("source_size") * F.col("blocks")))
    shards = math.ceil((due.agg(F.sum("slots")).first()[0] or 0) / shard_slots)
    due = (due.withColumn("whole", F.floor(F.col("slots") / F.lit(shards))).withColumn("part", F.col("slots") / F.lit(shards) - F.col("whole"))
           # The parts of slots lie end to end from 0; a draw takes the source whose part it hits.
           .withColumn("high", F.sum("part").over(Window.orderBy("source"))).withColumn("low", F.col("high") - F.col("part")))
    parts = due.agg(F.max("high")).first()[0] or 0.0

    def draws_up_to(shard):
        return F.floor(shard * F.lit(parts) + 0.5)

    every_shard = targets.sparkSession.range(1, shards + 1).withColumnRenamed("id", "shard")
    draws = (every_shard.withColumn("draws", draws_up_to(F.col("shard")) - draws_up_to(F.col("shard") - 1)).where("draws > 0")
             .select("shard", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int"))).alias("draw"))
             .withColumn("at", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "draw"), 11) / F.lit(2.0 ** 53) * F.lit(parts))
             .select("shard", "at", F.floor("at").alias("cell")))
    hit = due.where("part > 0").select("source", "low", "high", F.explode(F.sequence(F.floor("low"), F.floor("high"))).alias("cell"))
    drawn = draws.join(hit, "cell").where("at >= low and at < high").select("shard", "source", F.lit(1).cast("long").alias("n"))
    whole = due.where("whole > 0").select(
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(shards).cast("long"))).alias("shard"), "source", F.col("whole").alias("n"))
    counts = whole.unionByName(drawn).groupBy("shard", "source").agg(F.sum("n").alias("n"))
    numbered = (counts.withColumn("end", F.sum("n").over(Window.partitionBy("source").orderBy("shard")))
                .join(due.select("source", "blocks"), "source")
                # From here on there is a row per slot: a large source must not stay in one task.
                .repartition(max(targets.sparkSession.sparkContext.defaultParallelism, shards // 1024), "shard")
                .select("shard", "source", "blocks", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("slot"))
                .where(F.col("slot") < F.lit(repeats) * F.col("blocks")))
    slots = numbered.select("shard", "source", "blocks", F.pmod("slot", "blocks").alias("block"), F.floor(F.col("slot") / F.col("blocks")).alias("pass"))
    # Written, as a filter pushed through the permutation's steps would double with each.
    return written(permuted(slots, "block", "blocks", "source", seed).select(*PLACE), "mix-slots")


def mix(streams: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(shard, source, block, pass, at, row_no, doc_id, first, words): the pieces of documents that fill every slot.

    A piece is `words` words of a document from word number `first` on, and
    stands at word `at` of its block. Documents without words have no piece.
    """
    end = F.col("start") + F.col("size")
    low = F.greatest("start", F.col("block") * F.lit(block_words))
    pieces = (streams.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
              .select("source", "block", F.pmod(low, F.lit(block_words)).alias("at"), "row_no", "doc_id", (low - F.col("start")).alias("first"),
                      (F.least(end, (F.col("block") + 1) * F.lit(block_words)) - low).alias("words")))
    # A few thin rows of long documents make many pieces: never broadcast them.
    return slots.hint("merge").join(pieces, ["source", "block"]).select(*PLACE, "at", "row_no", "doc_id", "first", "words")


def block_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """(shard, source, block, pass, text): the words of every slot, joined by single spaces.

    doc_id must be unique and not NULL in docs. Each text is split once,
    however many slots it fills.
    """
    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct(*PLACE, "at", "first", "words")).alias("pieces"))
    split = F.array_remove(F.split("text", SPACE), "")
    cut = (docs.select("doc_id", split.alias("split")).join(wanted, "doc_id")
           .select(F.explode(F.transform("pieces", lambda p: F.struct(
               *(p[c].alias(c) for c in (*PLACE, "at")),
               F.array_join(F.slice("split", p["first"] + 1, p["words"]), " ").alias("text")))).alias("p")).select("p.*"))
    return cut.groupBy(*PLACE).agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts")).select(
        *PLACE, F.array_join("texts.text", " ").alias("text"))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Adds `weight`: the given weights in turn, over the sources by name."""
    turn = F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(weights)))
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def words_taken(spark: SparkSession, source: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    streams = word_streams(spark.read.parquet(f"{source}/documents.parquet"))
    targets = written(source_targets(cyclic_weights(streams.groupBy("source").agg(F.sum("size").alias("source_size")))), "mix-targets")
    taken = mix(streams, mix_slots(targets)).groupBy("row_no").agg(F.sum("words").alias("taken"))
    return (streams.join(targets, "source").join(taken, "row_no", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
