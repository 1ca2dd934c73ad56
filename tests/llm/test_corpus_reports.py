"""Source mix, collocations and filter orders against brute-force versions, on made-up rows with odd ones among them."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from playmart.llm import collocations, filter_audit, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Frequent phrases, copies, NULLs, empty and long texts, one source with half of the rows."""
    rnd = random.Random(5)
    vocabulary = ["The", "cat", "sat", "ON", "a", "mat", "é", "ß-x", "$5", "and|or", "Über", "run"]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([0, 1, 3, 40, 300])))
             .replace("mat", rnd.choice(["mat.", "mat;", "mat\n", "mat"])) for _ in range(120)]
    texts += [texts[3], texts[3], texts[7], None, None, "", "AAA " * 250, " ".join(vocabulary * 3000)]
    langs, sources = ["en", "de", None, "", "und"], ["a", "b", "ä", None, "Z"]
    return [(i, t, langs[i % 5 if i % 3 else 0], sources[i % 5 if i % 2 else 0]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must not disturb them.
    rows = [(*r, "x", 1, "y", 2) for r in made_up_documents()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, part string, size int, word string, start int").repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def expected_phrases(rows, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        found = []
        for phrase, a in phrases.items():
            if any(len(p) > len(phrase) and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in phrases.items()):
                continue
            score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return out


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations(docs, top):
    assert sorted(map(tuple, collocations.collocations(docs, top).collect())) == sorted(expected_phrases(made_up_documents(), top))


def test_automata_united_in_several_rounds(docs, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    monkeypatch.setattr(collocations, "RANGE_PATHS", 40)
    monkeypatch.setattr(collocations, "FAN_IN", 3)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(expected_phrases(made_up_documents(), 2000))


def test_phrase_ranges_do_not_grow_with_partitions(docs, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BITS", 2)
    monkeypatch.setattr(collocations, "HELD_PARTS", 40)
    many = docs.repartition(20)
    texts = many.select(F.lit("en").alias("lang"), F.lit(1).cast("long").alias("salt"), "text")
    automata = collocations.text_automata(texts, collocations.frequent_parts(texts, 1))
    assert 1 < automata.select("range").distinct().count() <= 4
    assert sorted(map(tuple, collocations.collocations(many).collect())) == sorted(expected_phrases(made_up_documents(), 2000))


def test_scores_beyond_64_bits(spark):
    a, left, right = 10**15, 10**15 + 7, 3 * 10**15 + 1
    row = spark.range(1).select(collocations.cut_score(*map(F.lit, (a, left, right)))).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 1000):
        df = spark.range(size).selectExpr("id as at", f"{size}L as size", "'k' as key", "id as before")
        moved = source_mix.permuted(df, "at", "size", "key").collect()
        assert sorted(r["at"] for r in moved) == list(range(size))
    assert sum(r["at"] == r["before"] for r in moved) < 20


def test_source_targets(spark):
    sizes, weights = {"a": 1000, "b": 10, "c": 300, "d": 0, "e": 40}, {"a": 1, "b": 5, "c": 2, "d": 3, "e": 1}
    full, due = set(), {}
    while True:  # reshares what the full sources can't take, as long as another one fills up
        rest = set(sizes) - full
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        due = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        more = {s for s in rest if due[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    expected = {**due, **{s: 2.0 * sizes[s] for s in full}}
    df = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
    assert {r["source"]: r["target"] for r in source_mix.source_targets(df).collect()} == pytest.approx(expected)


def test_mix_fills_blocks_with_whole_sources(docs):
    rows = made_up_documents()
    streams = source_mix.word_streams(docs)
    targets = source_mix.source_targets(source_mix.cyclic_weights(streams.groupBy("source").agg(F.sum("size").alias("source_size"))))
    slots = source_mix.mix_slots(targets, block_words=16, shard_slots=100)
    pieces = source_mix.mix(streams, slots, block_words=16)
    texts = {r["doc_id"]: WORD.findall(r["text"] or "") for r in docs.collect()}
    taken, by_source = collections.Counter(), collections.Counter()
    blocks = collections.defaultdict(list)
    for p in pieces.collect():
        taken[p["doc_id"]] += p["words"]
        by_source[p["source"]] += p["words"]
        blocks[p["shard"], p["source"], p["block"], p["pass"]].append((p["at"], texts[p["doc_id"]][p["first"]:p["first"] + p["words"]]))
    assert all(taken[i] <= 2 * len(texts[i]) for i in texts)
    for t in targets.collect():
        assert abs(by_source[t["source"]] - t["target"]) <= 16 * 12
    assert max(collections.Counter(k[0] for k in blocks).values()) <= 105
    written = {tuple(r[:4]): r["text"] for r in source_mix.block_texts(pieces, docs).collect()}
    assert written == {k: " ".join(w for _, ws in sorted(v) for w in ws) for k, v in blocks.items()}
    again = source_mix.mix(source_mix.word_streams(docs.repartition(2)), slots, block_words=16)
    assert collections.Counter(map(tuple, again.drop("row_no").collect())) == collections.Counter(map(tuple, pieces.drop("row_no").collect()))
    assert len(rows) == len(texts)


def test_filter_orders(spark, docs):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 130, 3)] + [(None, 1, 1), (6, None, None)]
    got = filter_audit.order_effects(filter_audit.failure_counts(docs, spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")), "ABCDE").collect()
    marks = {i: (q == 1, t == 1) for i, q, t in labels if q is not None}
    seen, facts = set(), collections.defaultdict(list)
    for i, text, lang, _ in made_up_documents():
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        facts[lang or ""].append(({f for f, v in failed.items() if v}, *marks.get(i, (False, False))))
    expected, removals = {}, collections.Counter()
    for part, rows in facts.items():
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                fails = sum(f in r[0] for r in rows)
                removals[part, f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), fails - len(gone), sum(r[0] == {f} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)]
    assert {tuple(r[:3]): list(r[3:]) for r in got} == {k: [*v, removals[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_nothing_in_nothing_out(spark, nothing):
    assert collocations.collocations(nothing).count() == 0
    assert filter_audit.order_effects(filter_audit.failure_counts(nothing, spark.createDataFrame(
        [], "doc_id long, quality int, toxic int")), "ABCDE").count() == 0
    streams = source_mix.word_streams(nothing)
    targets = source_mix.source_targets(source_mix.cyclic_weights(streams.groupBy("source").agg(F.sum("size").alias("source_size"))))
    assert source_mix.mix(streams, source_mix.mix_slots(targets)).count() == 0
