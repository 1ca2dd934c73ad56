"""Personal data in texts: patterns first, then the words that give them away.

An address or number found by its pattern is a protected value. A word in the
same text can disclose it too, however far away: how much is the pointwise
mutual information of the two over the corpus, as a share of the value's own information (1: whoever
reads the word knows the value). Words over a threshold are generalised, those
near 1 are removed. Only words seen with a value in several different
surroundings count, so copies of one text prove nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from playmart.llm.kernels import NOT_ALPHANUMERIC, byte_symbols, lower_ascii, span_hashes, text_slices, word_spans
from playmart.llm.scratch import membership_filter, perhaps_in, written

KINDS = ("email", "ip", "card", "phone")
REACH = 60  # characters on either side of a value that tell its surroundings apart
PAIRS = 1 << 20  # of values and words handed on at once
MIN_SURROUNDINGS = 3
FIRST_LOOK = 8  # one text in so many is counted first, to leave out common words
GENERALISE_FROM, REMOVE_FROM = 0.85, 0.95

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]{3,}")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
# Stands for the characters of a value; no text uses this code point.
_HIDDEN = "\U0010ffff"
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from each @ outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def personal_values(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) of all values, by start."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hashes(strings: list[str]) -> np.ndarray:
    """The kernels' word hashes of strings, A-Z lower-cased."""
    parts = [s.encode() for s in strings]
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes)
    data = lower_ascii(np.frombuffer(b"".join(parts), np.uint8))
    return span_hashes(byte_symbols(data), ends - sizes, ends).view(np.int64)


def _words(text: str) -> Iterator[tuple[str, int, int]]:
    """(word, start, end) of the words outside personal values, A-Z lower-cased."""
    pieces, at = [], 0
    for start, _, end in personal_values(text):
        if end > at:  # values may overlap
            pieces += [text[at:max(at, start)], _HIDDEN * (end - max(at, start))]
            at = end
    for m in _WORD.finditer(("".join(pieces) + text[at:]).translate(_LOWER)):
        if _HIDDEN not in m[0]:
            yield m[0], m.start(), m.end()


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans): personal data of every row of docs.

    `spans` lists (start, rank, kind, end) by start, in characters, end
    exclusive: the pattern kinds email, ip, card and phone, then "general" and
    "removed" for disclosing words. NULL and empty texts have none; equal
    rows have equal spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def find(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 2000):
                part = batch.slice(lo, 2000)
                base, values, around = [], [], []
                for t in part.column(2).to_pylist():
                    spans = personal_values(t)
                    base.append([{"start": a, "rank": k, "kind": KINDS[k], "end": b} for a, k, b in spans])
                    values += [KINDS[k] + t[a:b] for a, k, b in spans]
                    around += [f"{t[max(0, a - REACH):a]}\0{t[b:b + REACH]}" for a, _, b in spans]
                held = pa.StructArray.from_arrays([pa.array(_hashes(values)), pa.array(_hashes(around))], ["value", "around"])
                offsets = pa.array(np.cumsum([0, *map(len, base)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(base, pa.list_(pa.struct(
                        [("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))),
                     pa.ListArray.from_arrays(offsets, held)], ["doc_id", "text_hash", "base", "held"])

    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, "
        "base array<struct<start:int,rank:int,kind:string,end:int>>, held array<struct<value:long,around:long>>")
    found = written(found, "personal-values")
    held = found.select("text_hash", F.explode("held").alias("h")).select("text_hash", "h.*").distinct()
    # A value in fewer surroundings cannot have a word that counts.
    values = written(held.groupBy("value").agg(F.count_distinct("text_hash").alias("value_docs"), F.count_distinct("around").alias("places"))
                     .where(F.col("places") >= MIN_SURROUNDINGS).drop("places"), "repeated-values")
    texts = texts_with_values(docs, held.join(values.select("value"), "value"))
    words = written(disclosing_words(docs, found, texts, values), "disclosing-words")
    told = (word_places(texts, words).join(words, ["value", "word"])
            .groupBy("text_hash", "start", "end").agg(F.max("disclosure").alias("disclosure"))
            .groupBy("text_hash").agg(F.collect_list(F.struct(
                "start", F.when(F.col("disclosure") >= REMOVE_FROM, 5).otherwise(4).alias("rank"),
                F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("general").alias("kind"), "end")).alias("told")))
    return found.join(told, "text_hash", "left").select(
        "doc_id", "text_hash", F.array_sort(F.concat("base", F.coalesce("told", F.expr("slice(base, 1, 0)")))).alias("spans"))


def texts_with_values(docs: DataFrame, held: DataFrame) -> DataFrame:
    """(text_hash, text, held): each distinct text that holds one of the values, with its values and their surroundings."""
    owners = written(held.groupBy("text_hash").agg(F.collect_list(F.struct("value", "around")).alias("held")), "value-owners")
    wanted = membership_filter(owners, "text_hash")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(perhaps_in(wanted.value, batch.column(0).to_numpy())))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return written(docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(keep, "text_hash long, text string")
                   .dropDuplicates(["text_hash"]).join(owners, "text_hash"), "texts-with-values")


def disclosing_words(docs: DataFrame, found: DataFrame, texts: DataFrame, values: DataFrame) -> DataFrame:
    """(value, word, disclosure) of the words that give a value away; every count is of distinct texts."""
    def pair(batches):
        for batch in batches:
            for t, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _hashes(sorted({w for w, _, _ in _words(t)}))
                held = np.array(sorted((h["value"], h["around"]) for h in held), np.int64)
                # One place of each value stands for the text.
                first = np.diff(held[:, 0], prepend=held[0, 0] - 1) != 0
                step = max(1, PAIRS // max(1, len(words)))
                for at in range(0, len(held), step):
                    value, around, n = (np.repeat(c[at:at + step], len(words)) for c in (held[:, 0], held[:, 1], first.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(value), pa.array(np.tile(words, len(held[at:at + step]))), pa.array(around), pa.array(n)],
                        ["value", "word", "around", "n"])

    together = written(texts.select("text", "held").mapInArrow(pair, "value long, word long, around long, n long")
                       .groupBy("value", "word", "around").agg(F.sum("n").alias("n"))
                       .groupBy("value", "word").agg(F.sum("n").alias("both"), F.count("*").alias("places"))
                       .where(F.col("places") >= MIN_SURROUNDINGS).drop("places"), "words-with-values")
    names = found.groupBy("text_hash").count()
    n = F.lit(float(names.count()))

    def information(word_docs: str) -> Column:
        # A value that every text holds tells nothing.
        return F.log2(F.col("both") * n / (F.col("value_docs") * F.col(word_docs))) / F.nullif(F.log2(n / F.col("value_docs")), F.lit(0.0))

    # A part of the texts shows most words to be too common already, and further texts only lower the information.
    copied, name = names.where("count > 1"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    part = counted_words(distinct_texts(docs.where(F.pmod(name, F.lit(FIRST_LOOK)) == 0), copied))
    rare = written(together.join(part.withColumnRenamed("n", "seen"), "word", "left").join(values, "value")
                   .where(F.col("seen").isNull() | (information("seen") >= GENERALISE_FROM)).drop("seen"), "rare-words-with-values")
    word_docs = counted_words(distinct_texts(docs, copied), membership_filter(rare, "word", bits=24)).withColumnRenamed("n", "word_docs")
    return (rare.join(word_docs, "word")
            .withColumn("disclosure", information("word_docs")).where(F.col("disclosure") >= GENERALISE_FROM)
            .select("value", "word", "disclosure"))


def word_places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(text_hash, value, word, start, end): every place of a word that may disclose a value of its text."""
    pairs = membership_filter(words.select(F.expr("value ^ word").alias("pair")), "pair")

    def find(batches):
        for batch in batches:
            for name, t, held in zip(*(batch.column(i).to_pylist() for i in range(3))):
                places = list(_words(t))
                hashes = _hashes([w for w, _, _ in places])
                spans = np.array([p[1:] for p in places], np.int32).reshape(-1, 2)
                for value in {h["value"] for h in held}:
                    at = np.flatnonzero(perhaps_in(pairs.value, hashes ^ np.int64(value)))
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), name)), pa.array(np.full(len(at), value)), pa.array(hashes[at]),
                             pa.array(spans[at, 0]), pa.array(spans[at, 1])], ["text_hash", "value", "word", "start", "end"])

    return texts.mapInArrow(find, "text_hash long, value long, word long, start int, end int")


def counted_words(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """(word, n): texts with each word, or with each of the words that may be in the filter `wanted`."""
    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                data = lower_ascii(data)
                starts, ends, words = word_spans(data, offsets, NOT_ALPHANUMERIC)
                hashes = span_hashes(byte_symbols(data), starts, ends)
                near = np.arange(len(hashes)) if wanted is None else np.flatnonzero(perhaps_in(wanted.value, hashes))
                pairs = np.unique(np.stack([hashes[near], np.searchsorted(words, near, "right").astype(np.uint64)], 1), axis=0)
                terms, n = np.unique(pairs[:, 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def distinct_texts(docs: DataFrame, copied: DataFrame) -> DataFrame:
    """(text): each text of docs once; `copied` holds the text_hash of repeated texts."""
    repeated = membership_filter(copied, "text_hash")

    def single(batches):
        for batch in batches:
            yield batch.filter(pa.array(~perhaps_in(repeated.value, batch.column(0).to_numpy())))

    def perhaps_copied(batches):
        for batch in batches:
            yield batch.filter(pa.array(perhaps_in(repeated.value, batch.column(0).to_numpy())))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # Only texts that may have copies are shuffled.
    return named.mapInArrow(single, named.schema).unionByName(
        named.mapInArrow(perhaps_copied, named.schema).dropDuplicates(["text_hash"])).select("text")


def sanitise(docs: DataFrame) -> DataFrame:
    """docs with personal data replaced in `text`: [email] and so on, [general] for words, nothing for removed ones.

    All columns and rows stay; texts without personal data are unchanged.
    """
    spans = (personal_spans(docs).where(F.size("spans") > 0).select("text_hash", "spans").dropDuplicates(["text_hash"]))
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"),
                         F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash"))

    def replace(batches):
        for batch in batches:
            out = []
            for t, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if spans:
                    pieces, at = [], 0
                    for s in spans:
                        if s["end"] > at:  # values may overlap
                            pieces.append(t[at:max(at, s["start"])])
                            pieces.append("" if s["kind"] == "removed" else f"[{s['kind']}]")
                            at = s["end"]
                    t = "".join(pieces) + t[at:]
                out.append(t)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["row", "text"])

    schema = StructType([StructField("row", packed.schema["row"].dataType), StructField("text", StringType())])
    return (packed.join(spans, "text_hash", "left").select("row", "text", "spans").mapInArrow(replace, schema)
            .select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    spans = personal_spans(spark.read.parquet(f"{source}/documents.parquet"))

    def joined(which):
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def found(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return spans.select(
        "doc_id", *(found(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
