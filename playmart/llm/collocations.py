"""Phrases whose words stand together far more often than their parts would.

Phrases are counted in acyclic automata: a path of words leads from the start
to a count, and phrases that begin alike share the path. Each task sorts the
phrases of some texts and turns them into one automaton. These are cut by
range of the first two words, and the pieces of one range are united, which
adds up the counts of equal paths. The parts of a phrase are phrases too:
composing the automata with the counts looks them up.

A phrase cannot be frequent when one of its parts is not, so words and pairs
are counted first and a filter of fixed size keeps most rare paths out of the
automata. Inside them a word is a 64-bit hash of its language and letters.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.kernels import byte_symbols, lower_ascii, mix, span_hashes, text_slices, word_spans
from playmart.llm.scratch import membership_filter, perhaps_in, written

PIECE_ENDS = bytes([*b".,;:!?", *range(0x0A, 0x0E)])
MIN_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
SHARD_WORDS = 1 << 19  # words of text for one automaton
SLICE_BYTES = 1 << 19
RANGE_PATHS = 1 << 20  # paths kept apart while they are united
FAN_IN = 4096  # automata united at once
# Texts of one automaton are cut into at most 2**RANGE_BITS ranges. Each range is a
# row of the exchange, so its rows grow with the texts and not with their square.
RANGE_BITS = 10
HELD_PARTS = 1 << 22  # counts kept apart while they are added up

# An automaton as flat arrays: pairs of first words in the order of their hash,
# each with its count and the number of third words after it; then those words
# with their counts.
ARRAYS = {"first": np.uint64, "second": np.uint64, "n": np.int64, "follow": np.int64, "third": np.uint64, "third_n": np.int64}
WORDS = pa.list_(pa.struct([("word", pa.int64()), ("lang", pa.string()), ("text", pa.string())]))
AUTOMATON = "range int, shard long, words array<struct<word:long,lang:string,text:string>>, " + ", ".join(f"{name} binary" for name in ARRAYS)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def automaton(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """The arrays of an automaton from paths with counts, repeats added up.

    `third` is 0 for a path of two words; every pair must have one.
    """
    pair = pair_hash(first, second)
    order = np.lexsort((third, pair))
    pair, third = pair[order], third[order]
    new_pair = np.diff(pair, prepend=~pair[:1]) != 0
    new = np.flatnonzero(new_pair | (np.diff(third, prepend=third[:1]) != 0))
    own = new_pair[new]  # a pair's own count comes before its third words
    n = np.add.reduceat(n[order], new) if len(new) else n
    follow = np.diff(np.append(np.flatnonzero(own), len(own))) - 1
    return [first[order][new_pair], second[order][new_pair], n[own], follow, third[new][~own], n[~own]]


def paths(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The paths of an automaton, as automaton() takes them."""
    first, second, n, follow, third, third_n = arrays
    return [np.concatenate([first, np.repeat(first, follow)]), np.concatenate([second, np.repeat(second, follow)]),
            np.concatenate([np.zeros(len(first), np.uint64), third]), np.concatenate([n, third_n])]


def _rows(ranges: list[int], shard: int, pieces: list[list[np.ndarray]], words: list | None = None) -> pa.RecordBatch:
    """One row for each piece of an automaton, all in one batch; `words` goes to the first."""
    columns = {"range": pa.array(ranges, pa.int32()), "shard": pa.array([shard] * len(ranges), pa.int64()),
               "words": pa.array([words] + [None] * (len(ranges) - 1), WORDS),
               **{name: pa.array([a.astype(t, copy=False).tobytes() for a in column], pa.binary())
                  for (name, t), column in zip(ARRAYS.items(), zip(*pieces))}}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _loaded(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    return [np.frombuffer(batch[name][row].as_buffer(), t) for name, t in ARRAYS.items()]


def _slices(batches) -> Iterator[tuple]:
    """Runs of texts with their bytes and words: (rows, bytes, starts, ends, owners, hashes, whether the next word is in the same piece)."""
    ends_piece = np.isin(np.arange(256), list(PIECE_ENDS))
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch["text"], SLICE_BYTES):
            data = lower_ascii(data)
            starts, ends, at = word_spans(data, offsets, b" \t" + PIECE_ENDS)
            owner = np.repeat(np.arange(hi - lo), np.diff(at))
            salt = batch["salt"][lo:hi].to_numpy().view(np.uint64)
            words = mix(span_hashes(byte_symbols(data), starts, ends) + salt[owner])
            piece = np.searchsorted(np.flatnonzero(ends_piece[data]), starts) + owner
            yield batch.slice(lo, hi - lo), data, starts, ends, owner, words, np.append(np.diff(piece) == 0, False)[: len(words)]
        # Workers live on: what a large batch took goes back at once.
        pa.default_memory_pool().release_unused()


def frequent_parts(texts: DataFrame, min_count: int) -> DataFrame:
    """(part, n): hashes of all words and pairs with min_count occurrences, and of languages with so many words.

    Tasks exchange sorted arrays of hashes and counts, cut by range of the
    hash; several ranges, picked by chance, make a task.
    """
    ranges = min(16 * texts.rdd.getNumPartitions(), 1 << RANGE_BITS)
    tasks = -(-ranges // 4)

    def add(parts, counts):
        parts, counts = np.concatenate(parts), np.concatenate(counts)
        order = np.argsort(parts)
        first = np.flatnonzero(np.diff(parts[order], prepend=~parts[order[:1]]))
        return parts[order][first], np.add.reduceat(counts[order], first) if len(first) else counts

    def shared(parts, counts):
        parts, counts = add(parts, counts)
        edges = np.searchsorted(parts >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(ranges))
        filled = np.flatnonzero(np.diff(edges))
        cuts = list(zip(edges[filled].tolist(), edges[filled + 1].tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(filled.astype(np.int32)), pa.array([parts[a:b].tobytes() for a, b in cuts], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary())], ["range", "parts", "counts"])

    def count(batches):
        held, n = [], 0
        for rows, _, _, _, owner, words, joined in _slices(batches):
            at = np.flatnonzero(joined)
            salts, of = np.unique(rows["salt"].to_numpy().view(np.uint64), return_inverse=True)
            held += [np.unique(np.concatenate([words, pair_hash(words[at], words[at + 1])]), return_counts=True),
                     (salts, np.bincount(of[owner], minlength=len(salts)))]
            n += len(words)
            if n >= SHARD_WORDS:
                yield shared(*zip(*held))
                held, n = [], 0
        if held:
            yield shared(*zip(*held))

    def total(batches):
        at, held, n, limit = None, [], 0, HELD_PARTS
        for batch in batches:
            for row, number in enumerate(batch["range"].to_pylist()):
                if number != at and held:
                    yield frequent(held)
                    held, n, limit = [], 0, HELD_PARTS
                at = number
                held.append((np.frombuffer(batch["parts"][row].as_buffer(), np.uint64),
                             np.frombuffer(batch["counts"][row].as_buffer(), np.int64)))
                n += len(held[-1][0])
                if n > limit:
                    held = [add(*zip(*held))]
                    n = len(held[0][0])
                    limit = 2 * n + HELD_PARTS
        if held:
            yield frequent(held)

    def frequent(held):
        parts, n = add(*zip(*held))
        return pa.RecordBatch.from_arrays([pa.array(parts[n >= min_count].view(np.int64)), pa.array(n[n >= min_count])], ["part", "n"])

    return written(texts.mapInArrow(count, "range int, parts binary, counts binary").repartition(tasks, "range")
                   .sortWithinPartitions("range").mapInArrow(total, "part long, n long"), "phrase-parts")


def text_automata(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """(range, shard, words, arrays): automata of the phrases without a rare part, one for every SHARD_WORDS words.

    Each is cut into ranges of the first two words. `words` holds the words on
    its paths, in one row of each automaton.
    """
    frequent = membership_filter(parts, "part")
    bits = min((4 * texts.rdd.getNumPartitions()).bit_length(), RANGE_BITS)

    def built(held: list[list[np.ndarray]], names: dict[int, tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        first, second, third = (np.concatenate(a) for a in zip(*held))
        whole = automaton(first, second, third, np.ones(len(first), np.int64))
        shard = int.from_bytes(os.urandom(7), "little")
        ranges, pieces = [0], [[x[:0] for x in whole]]
        edges = np.searchsorted(pair_hash(*whole[:2]) >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64)).tolist()
        thirds = np.concatenate([[0], np.cumsum(whole[3])])
        for number, (lo, hi) in enumerate(zip(edges, edges[1:])):
            if lo < hi:
                ranges.append(number)
                pieces.append([x[lo:hi] for x in whole[:4]] + [x[thirds[lo]:thirds[hi]] for x in whole[4:]])
        yield _rows(ranges, shard, pieces, [{"word": w, "lang": lang, "text": t} for w, (lang, t) in names.items()])

    def build(batches):
        held, names, n = [], {}, 0
        for rows, data, starts, ends, owner, words, joined in _slices(batches):
            two = np.flatnonzero(joined)
            two = two[perhaps_in(frequent.value, pair_hash(words[two], words[two + 1]))]
            three = two[np.isin(two + 1, two, assume_unique=True)]
            held.append([words[np.append(two, three)], words[np.append(two, three) + 1],
                         np.append(np.zeros(len(two), np.uint64), words[three + 2])])
            on_paths = np.union1d(two, two + 1)
            named, where = np.unique(words[on_paths].view(np.int64), return_index=True)
            langs = rows["lang"].to_pylist()
            for word, i in zip(named.tolist(), on_paths[where].tolist()):
                if word not in names:
                    names[word] = langs[owner[i]], data[starts[i]:ends[i]].tobytes().decode()
            n += len(words)
            if n >= SHARD_WORDS:
                yield from built(held, names)
                held, names, n = [], {}, 0
        if held:
            yield from built(held, names)

    return written(texts.mapInArrow(build, AUTOMATON), "phrase-automata")


def united(automata: DataFrame) -> DataFrame:
    """(range, shard, arrays): one automaton for each range of first pairs, with the counts of all.

    A few thousand automata meet in rounds of FAN_IN at a time, so that even
    the paths after a very common pair never come to one task all at once.
    """
    def unite(batches):
        at, held, n = None, [], 0
        for batch in batches:
            for row, key in enumerate(zip(batch["range"].to_pylist(), batch["shard"].to_pylist())):
                if held and (key != at or n > 4 * RANGE_PATHS):
                    one = automaton(*(np.concatenate(x) for x in zip(*held)))
                    held = [paths(one)]
                    n = len(held[0][0])
                    if key != at:
                        yield _rows([at[0]], at[1], [one])
                        held, n = [], 0
                at = key
                held.append(paths(_loaded(batch, row)))
                n += len(held[-1][0])
        if held:
            yield _rows([at[0]], at[1], [automaton(*(np.concatenate(x) for x in zip(*held)))])

    pieces = automata.where("words is null")
    shards, ranges = automata.where("words is not null").count(), automata.select("range").distinct().count()
    while shards > 1:
        shards = -(-shards // FAN_IN)
        pieces = (pieces.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(shards))).repartition(shards * ranges, "range", "shard")
                  .sortWithinPartitions("range", "shard").mapInArrow(unite, AUTOMATON))
    return pieces


def frequent_phrases(automata: DataFrame, min_count: int) -> DataFrame:
    """(first, second, third, a, pair, rest, start, longer): all paths with min_count occurrences.

    `third` and `rest`, the hash of the last two words, are NULL for phrases
    of two words. `start` is the count of the first two words and `longer`
    the highest count of the same two with a third after them.
    """
    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = _loaded(batch, row)
                first, second, third, n = paths(arrays)
                pairs = len(arrays[0])
                owner = np.append(np.arange(pairs), np.repeat(np.arange(pairs), arrays[3]))
                longer = np.zeros(pairs, np.int64)
                keep = np.flatnonzero(n >= min_count)
                np.maximum.at(longer, owner[keep[keep >= pairs]], n[keep[keep >= pairs]])
                short = keep < pairs
                hashes = [x[keep].view(np.int64) for x in (first, second, third, pair_hash(first, second), pair_hash(second, third))]
                columns = {"first": pa.array(hashes[0]), "second": pa.array(hashes[1]), "third": pa.array(hashes[2], mask=short),
                           "a": pa.array(n[keep]), "pair": pa.array(hashes[3]), "rest": pa.array(hashes[4], mask=short),
                           "start": pa.array(n[owner[keep]]), "longer": pa.array(longer[owner[keep]])}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return united(automata).mapInArrow(
        read, "first long, second long, third long, a long, pair long, rest long, start long, longer long")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts up to 10^16."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's first phrases of two and three words.

    Texts are lower-cased (A-Z) and end a piece at . , ; : ! ? and line breaks;
    words are what spaces and tabs separate, and phrases lie within a piece.
    `a`, `l` and `r` count the phrase, its part before and its part after the
    weakest cut, `n` all words of the language. A phrase inside a longer one
    that makes up half of its occurrences or more is left out. NULL texts
    count as empty, a NULL lang as `und`; other columns are not read.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col("text").cast("string").alias("text"))
    parts = frequent_parts(texts, min_count)
    automata = text_automata(texts, parts)
    phrases = written(frequent_phrases(automata, min_count), "frequent-phrases")
    words = written(automata.select(F.explode("words").alias("w")).select("w.*").dropDuplicates(["word"]).join(
        parts.select(F.col("part").alias("word"), "n"), "word"), "phrase-words")

    def word(which):
        return words.select(F.col("word").alias(which), F.struct("lang", "text", "n").alias(f"{which}_word"))

    # Longer phrases that end with a pair, and the counts of those endings.
    ending = phrases.where("rest is not null").groupBy(F.col("rest").alias("pair")).agg(F.max("a").alias("ended"))
    kept = (phrases.join(ending, "pair", "left")
            .where(F.col("third").isNotNull() | (100 * F.greatest("longer", F.coalesce("ended", F.lit(0))) < COVERED_PERCENT * F.col("a")))
            .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third", "left")
            .join(parts.select(F.col("part").alias("rest"), F.col("n").alias("rest_n")), "rest", "left"))

    def cut(left, right):
        return F.struct(cut_score(F.col("a"), left, right).alias("score"), left.alias("l"), right.alias("r"))

    early = cut(F.col("first_word.n"), F.coalesce("rest_n", "second_word.n"))
    late = cut(F.col("start"), F.col("third_word.n"))
    best = F.when(F.col("third").isNotNull() & (late["score"] < early["score"]), late).otherwise(early)
    scored = kept.select(F.col("first_word.lang").alias("lang"), "a", best.alias("cut"),
                         F.concat_ws(" ", "first_word.text", "second_word.text", "third_word.text").alias("phrase")).select("*", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.withColumn("part", F.xxhash64("lang")).join(parts, "part")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))


def ranked_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The first 2,000 phrases of every language over all documents."""
    return collocations(spark.read.parquet(f"{source}/documents.parquet"))
