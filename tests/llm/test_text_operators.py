"""Every text operator against a brute-force version, on small made-up rows with the odd cases among them."""

import collections
import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playmart.llm import (
    bpe,
    byte_repeats,
    decontaminate,
    kernels,
    personal_data,
    repeats,
    shingle_join,
    token_files,
    word_repeats,
)

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")


def sentences(seed, n, words=60):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 7))) for _ in range(400)]
    return [" ".join(rnd.choices(vocabulary, k=words)) for _ in range(n)]


def made_up_documents():
    """Distinct, equal, nearly equal, empty, NULL, short, long and periodic texts; repeated and missing ids."""
    a, b, c, d = sentences(1, 4)
    near = a.split()
    near[30] = "changed"
    texts = [a, b, a, " ".join(near), a + " " + b, None, "", "  \n", "one", "One", c + "\n" + d, d.upper(), "ab " * 300,
             "x" * 1500, " ".join(sentences(2, 40)) + " " + c, c, "é ß \x1c tab\tend"]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, (3, b), (None, d), (None, a), (0, a)]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must not disturb them.
    rows = [(i, t, "x", "y", 1, "z") for i, t in made_up_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, spans string, n_words int, score string").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def same(df, expected):
    assert collections.Counter(map(tuple, df.collect())) == collections.Counter(expected)


@pytest.mark.parametrize("limits", [{}, {"tile_documents": 2, "family_shingles": 50}])
def test_near_duplicates(docs, nothing, limits):
    rows = made_up_documents()
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and 100 * len(one & other) >= 75 * len(one | other):
                    root[i] = root[j] = min(root[i], root[j])
    got = shingle_join.duplicate_classes(docs, **limits).collect()
    assert len(got) == len(rows)
    want = collections.Counter()
    for r in set(root):
        members = [i for i in range(len(rows)) if root[i] == r]
        want[tuple(sorted((rows[i][0] is None, rows[i][0] or 0, len(sets[i])) for i in members))] += 1
    classes = collections.defaultdict(list)
    for r in got:
        # Equal rows without words share a key but no links.
        classes[r["class"]].append((r.doc_id is None, r.doc_id or 0, r.n_shingles))
    assert collections.Counter(tuple(sorted(c)) for c in classes.values()) == want
    kept = shingle_join.one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(want)
    assert shingle_join.duplicate_classes(nothing).count() == 0


def test_repeated_words(docs, nothing):
    rows = made_up_documents()
    words = [(t or "").encode().split() for _, t in rows]
    order = [-2**63 if i is None else i for i, _ in rows]
    first = {}
    for i, own in zip(order, words):
        for k in range(len(own) - 49):
            key = tuple(own[k: k + 50])
            first[key] = min(first.get(key, i), i)
    want = []
    for (i, _), at, own in zip(rows, order, words):
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 49):
            gone[k: k + 50] |= first[tuple(own[k: k + 50])] < at
        want.append((i, len(own), int(gone.sum()), b" ".join(w for w, g in zip(own, gone) if not g).decode()))
    same(word_repeats.remove_repeated_words(docs), want)
    assert sum(w[2] for w in want) > 100
    assert word_repeats.remove_repeated_words(nothing).count() == 0


@pytest.mark.parametrize("operator, units, window, gram, earlier", [
    (word_repeats, "_words", 50, 10, True), (byte_repeats, "_bytes", 70, 20, False)])
def test_refined_fingerprints_find_the_same_passages(docs, operator, units, window, gram, earlier):
    keyed = repeats.keyed(docs)

    def passages(frequent):
        spans = repeats.repeated_spans(keyed, getattr(operator, units), window, gram, earlier, not earlier, frequent=frequent)
        return {r.doc_key: {at for s in r.spans for at in range(s["first"], s["last"])} for r in spans.collect()}

    assert passages(1) == passages(10**9) != {}


@pytest.mark.parametrize("window", [400, 70])
def test_repeated_bytes(docs, nothing, window):
    rows = [(i, (t or "").encode()) for i, t in made_up_documents()]
    places = collections.Counter(t[k: k + window] for _, t in rows for k in range(len(t) - window + 1))
    want = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - window + 1):
            gone[k: k + window] |= places[text[k: k + window]] > 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((i, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    got = byte_repeats.remove_repeated_bytes(docs, window)
    assert collections.Counter((*r[:4], bytes(r.kept)) for r in got.collect()) == collections.Counter(want)
    assert byte_repeats.remove_repeated_bytes(nothing, window).count() == 0


def test_texts_are_read_a_few_at_a_time():
    column = pa.array([None, *["x" * (1 << 18)] * 64])
    before, most = pa.total_allocated_bytes(), 0
    for _, _, data, _ in kernels.text_slices(column):
        most = max(most, len(data), pa.total_allocated_bytes() - before)
    assert most <= 1 << 20


def test_windows_are_compared_a_few_at_a_time():
    windows = np.arange(1000, dtype=np.uint64)
    rows = pa.RecordBatch.from_arrays(
        [pa.array([7] * 400), pa.array(range(400)), pa.array(range(400)), pa.array([0] * 400), pa.array([windows.tobytes()] * 400)],
        ["print", "doc_key", "doc_id", "first", "windows"])
    parts = list(repeats._compare(None, 50, True)(iter([rows])))
    assert len(parts) > 1 and sum(len(p) for p in parts) == 399
    assert {tuple(r.values()) for p in parts for r in p.to_pylist()} == {(k, 0, 1049) for k in range(1, 400)}


def test_benchmark_passages(spark, docs, nothing):
    a, b, c, _ = sentences(1, 4)
    items = [(1, " ".join(a.split()[5:25])), (2, "ONE!"), (3, None), (4, "..."), (None, " ".join(c.split()[:12])), (10, a), (10, a),
             (11, " ".join(b.split()[-3:]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        for k in range(max(0, len(words) - 9) or bool(words)):
            windows[tuple(words[k: k + 10])].add(item)
    want = []
    for i, text in made_up_documents():
        words, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k: k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k: k + n])]
        want.append((i, len(words), len(hit), tuple(sorted(str(f) for f in found if f is not None))))
    got = decontaminate.benchmark_hits(docs, table).drop("text_hash").collect()
    assert collections.Counter((*r[:3], tuple(r.item_ids)) for r in got) == collections.Counter(want)
    clean = decontaminate.clean_documents(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(w[2] == 0 for w in want)
    assert decontaminate.benchmark_hits(nothing, table).count() == 0
    assert decontaminate.clean_documents(docs, table.limit(0)).count() == len(want)


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def test_personal_values_match_plain_patterns():
    rnd = random.Random(3)
    for _ in range(20_000):
        text = "".join(rnd.choices("a.@-+ 0123456789()é", k=rnd.randint(0, 50)))
        want = []
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                right = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                         14 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 10 <= len(digits) <= 15)[kind]
                if right:
                    want.append((m.start(), kind, m.end()))
        assert personal_data.personal_values(text) == sorted(want), text


def test_words_that_disclose_a_value_are_replaced(spark, nothing):
    # Made-up names and addresses; "Quorl" stands only by one address, in different surroundings.
    rows = [(i, f"{w} met Quorl at q@x.org {w} again") for i, w in enumerate(["blue", "green", "black", "white"])]
    rows += [(100 + i, f"plain text number {i} met again at noon") for i in range(60)] + [(None, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table).collect()}
    assert clean[0] == "blue met  at [email] blue again"
    assert clean[100] == rows[4][1] and clean[None] is None and clean[5] == ""
    assert personal_data.personal_spans(nothing).count() == 0 and personal_data.sanitise(nothing).count() == 0


def test_disclosing_words_go_wherever_they_stand(spark):
    # A made-up person, named far from their address and once more at the end.
    texts = [f"Zanzibarian {t} ann.made-up@example.org {t} zanzibarian" for t in sentences(23, 4, 40)] + sentences(24, 400, 12)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.sanitise(table).collect()]
    assert not any("anzibarian" in t for t in clean) and len(clean) == len(texts)
    assert personal_data.sanitise(table.where("doc_id < 4")).count() == 4


def test_copies_do_not_hide_disclosing_words(spark):
    # A made-up person; one of the four texts about them is copied many times.
    texts = [f"{t} zanzibarian mail ann.made-up@example.org {t[::-1]}" for t in sentences(21, 4, 12)]
    texts += [texts[0]] * 300 + sentences(22, 400, 12)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.sanitise(table).collect()]
    assert not any("zanzibarian" in t or "ann.made-up" in t for t in clean)


@needs_tokenizer
def test_a_word_is_encoded_once_whatever_marks_follow_it():
    spec = json.loads(bpe.read_tokenizer(TOKENIZER))
    encoder, asked = bpe.PrefixEncoder(spec["model"]), collections.Counter()

    def encode(piece):
        asked[piece] += 1
        return encoder(piece)

    ids_of = bpe.ChunkIds(bpe.Splitter(spec), encode)
    text = " ".join(word + marks for word in ("tone", "song", "été") for marks in ("", ",", ".", "!?", "...", "-", "***", "'", "'s", "<"))
    library = Tokenizer.from_file(TOKENIZER)
    assert np.frombuffer(ids_of.text(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert asked["tone"] == asked["song"] == 1
    assert not {"tone,", "song...", "été***"} & set(ids_of)


@needs_tokenizer
def test_token_ids_and_files(spark, docs, nothing):
    library = Tokenizer.from_file(TOKENIZER)
    spec = bpe.read_tokenizer(TOKENIZER)
    rows = made_up_documents()
    odd = ["<|endoftext|>x", "Foo<|startoftext|> BAR", "ΑΣ Σ", "İI ŒŁ", "don't I'LL 's'", "12½ ²", "日本語 한국어", "a" * 3000, "é ͅ"]
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in [*rows, *enumerate(odd)]]
    more = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    got = bpe.encode_texts(docs.select("doc_id", "text").union(more), spec).collect()
    assert collections.Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == collections.Counter(
        (i, tuple(ids), library.decode(ids, skip_special_tokens=False)) for i, ids in want)
    root = spark.sparkContext.getCheckpointDir()
    token_files.write_token_files(docs, f"{root}/token-files-test", spec, 2)
    files = token_files.read_token_files(spark, f"{root}/token-files-test").orderBy("start").collect()
    assert collections.Counter((r.doc_id, bytes(r.ids)) for r in files) == collections.Counter(
        (i, np.array([*ids, 2], "<u4").tobytes()) for i, ids in want[: len(rows)])
    at, ids = 0, [r.doc_id for r in files]
    for r in files:
        assert r.start == at
        at += len(r.ids) // 4
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    token_files.write_token_files(nothing, f"{root}/token-files-none", spec, 2)
    assert token_files.read_token_files(spark, f"{root}/token-files-none").count() == 0
    assert zlib.crc32(b"") == 0 and hashlib.sha256(b"").digest()


@pytest.mark.parametrize("skew", [0.5, 1.0, 3.0])
def test_code_is_prefix_free_bounded_and_reversible(skew):
    rng = np.random.default_rng(7)
    ids = np.minimum(rng.pareto(skew, 50_000) * 20, 60_000).astype(np.int64)
    counts = np.bincount(ids)
    lengths = token_files.code_lengths(counts)
    used = lengths[counts > 0].astype(float)
    assert used.max() <= token_files.MAX_BITS and np.isclose((2.0 ** -used).sum(), 1)
    share = counts[counts > 0] / len(ids)
    entropy = -(share * np.log2(share)).sum()
    assert entropy <= (lengths[ids].mean()) < entropy + 1
    for n in (0, 1, 255, 256, 257, 50_000):
        starts, bits = token_files.pack(ids[:n], token_files.canonical_codes(lengths), lengths)
        assert (token_files.unpack(bits, starts, n, token_files.decoding_table(lengths)) == ids[:n]).all()


def test_address_with_thousands_of_leading_zeros():
    text = "at " + "0" * 5000 + "1.2.3.4 or 0000.0.0.255 or 1.2.3.0256"
    assert [(a, b) for a, _, b in personal_data.personal_values(text)] == [(3, 5010), (5014, 5026)]
