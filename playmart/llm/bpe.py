"""Byte-pair encoding and decoding of whole texts, exact to the tokenizer file.

The encoder never replays merges over a word. It fills one cell per prefix:
the last token of that prefix's encoding, which is unique. Tokens ending at a
position come from an automaton over the vocabulary; a token fits when its
start is a known prefix whose last token may stand before it, that is, when no
merge would have joined the two across their border. Following the cells back
from the end gives the ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.kernels import text_slices

WORD_END = "</w>"
# Words remembered per Python worker; full caches start again empty.
CACHED_WORDS = 400_000
# Letters shifted by this much stand for "last letter of its word" in the automaton.
_LAST = 0x1000
# Marks that are a piece of their own behind a word; an apostrophe may begin an ending, "<" a special token.
MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Splitter:
    """Splits text into the pieces that are encoded on their own, as the tokenizer file says."""

    def __init__(self, spec: dict):
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._letters = byte_letters()

    def __call__(self, text: str) -> Iterator[tuple[str, int | None]]:
        """(piece in byte letters, None) or (special token, its id), in order."""
        for part in self._special.split(text) if self._special and "<" in text else (text,):
            if part in self.special:
                yield part, self.special[part]
                continue
            if part.isascii():
                part = part.lower()
            else:  # letter by letter, so a capital sigma never becomes a final one
                part = "σ".join(p.lower() for p in unicodedata.normalize("NFC", part).split("Σ"))
            for piece in self._pieces.findall(part):
                yield piece if piece.isalpha() and piece.isascii() else "".join(map(self._letters.__getitem__, piece.encode())), None


class PrefixEncoder:
    """Encodes one piece by the last token of each of its prefixes."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left, right, rank of the merge
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair_ids = ids[left], ids[right]
            self.rank[pair_ids] = rank
            self.parts.setdefault(ids[left + right], (*pair_ids, rank))
        self._whole: dict[int, bool] = {}
        self._fits: dict[int, bool] = {}  # by left id * 2^32 + right id
        self.automaton = ahocorasick.Automaton()
        for token, token_id in ids.items():
            letters = self._marked(token.removesuffix(WORD_END), token.endswith(WORD_END))
            if letters and self.whole(token_id):
                self.automaton.add_word(letters, (token_id, len(letters)))
        self.automaton.make_automaton()

    @staticmethod
    def _marked(letters: str, ends_word: bool) -> str:
        return letters[:-1] + chr(ord(letters[-1]) + _LAST) if ends_word and letters else letters

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that touch the left (0) or right (1) border while `token` forms, each with the rank that ends it."""
        chain, until = [(token, float("inf"))], 0.0
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            chain.append((token, until))
        return chain

    def _joined(self, left: int, right: int, before: float = float("inf")) -> bool:
        """True when a merge of rank under `before` crosses the border of two neighbouring tokens."""
        # Equal ranks go from left to right: the left neighbour's own merge
        # comes before the one across the border, the right one's after it.
        return any(
            (r := self.rank.get((a, b))) is not None and r < before and r < a_until and r <= b_until
            for a, a_until in self._border(left, 1) for b, b_until in self._border(right, 0))

    def fits(self, left: int, right: int) -> bool:
        """True when encoding the two tokens' text together gives just these two tokens."""
        if len(self._fits) > 4 * CACHED_WORDS:
            self._fits.clear()
        answer = self._fits[left << 32 | right] = not self._joined(left, right)
        return answer

    def whole(self, token: int) -> bool:
        """True when the token's own text encodes to the token."""
        if token not in self._whole:
            left, right, rank = self.parts.get(token, (None, None, None))
            self._whole[token] = left is None or (
                self.whole(left) and self.whole(right) and not self._joined(left, right, rank))
        return self._whole[token]

    def __call__(self, piece: str) -> list[int]:
        last: list[int] = [-1] * (len(piece) + 1)
        starts = [0] * (len(piece) + 1)
        known = self._fits.get
        for end, (token, length) in self.automaton.iter(self._marked(piece, True)):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    fits = known(before << 32 | token)
                    if not (self.fits(before, token) if fits is None else fits):
                        continue
                last[end], starts[end] = token, start
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]


class ChunkIds(dict):
    """Little-endian 32-bit ids of blank-separated chunks of text, computed when first asked for.

    No piece crosses white space, so a text's ids are its chunks' ids in order.
    """

    def __init__(self, splitter: Splitter, encode_piece: Callable[[str], list[int]]):
        super().__init__()
        self._splitter, self._encode = splitter, encode_piece

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(MARKS)
        if len(word) < len(chunk) and word.isalpha():
            # Joined anew each time: remembered, a word would be kept once for each mark behind it.
            return self[word] + self[chunk[len(word):]]
        if chunk.isascii() and chunk.isalpha():
            piece = chunk.lower()
            value = self._bytes(piece) if piece == chunk else self[piece]
        else:
            value = b"".join([
                array("I", [special]).tobytes() if special is not None
                else self[piece] if piece.isascii() and piece.isalpha() else self._bytes(piece)
                for piece, special in self._splitter(chunk)])
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(chunk) <= 200:
            self[chunk] = value
        return value

    def _bytes(self, piece: str) -> bytes:
        return array("I", self._encode(piece)).tobytes()

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_codecs: dict[str, tuple[ChunkIds, np.ndarray]] = {}


def codec(spec: str) -> tuple[ChunkIds, list[str]]:
    """The worker's encoder and id-to-token table for a tokenizer file's JSON text."""
    if spec not in _codecs:
        parsed = json.loads(spec)
        tokens = [""] * (1 + max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])]))
        for token, i in parsed["model"]["vocab"].items():
            tokens[i] = token
        for t in parsed["added_tokens"]:
            tokens[t["id"]] = t["content"]
        _codecs.clear()
        _codecs[spec] = ChunkIds(Splitter(parsed), PrefixEncoder(parsed["model"])), tokens
    return _codecs[spec]


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of docs; other columns are ignored.

    `ids` are the token ids of the whole text; `decoded` is the text that they
    decode to, special tokens included: this vocabulary's tokens joined by one
    blank. NULL and empty texts give no ids and an empty text. Repeated rows
    stay repeated; a NULL doc_id stays NULL.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        ids_of, tokens = codec(spec.value)
        for batch in batches:
            for first, last, _, _ in text_slices(batch.column(1), 1 << 20):
                ids, decoded, sizes = [], [], [0]
                for text in batch.column(1)[first:last].to_pylist():
                    ids.append(ids_of.text(text or ""))
                    own = np.frombuffer(ids[-1], "<u4")
                    sizes.append(len(own))
                    decoded.append(" ".join(map(tokens.__getitem__, own.tolist())))
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), flat),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return encode_texts(docs, read_tokenizer(tokenizer)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def read_tokenizer(path: str | None = None) -> str:
    """JSON text of a tokenizer file; by default the word vocabulary in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
