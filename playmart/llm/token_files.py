"""Compressed token-id files: canonical, length-limited Huffman code over global counts.

Layout. A token-file folder is a Parquet table with one row per block and a
one-row table beside it holding the code: the bit length of every id's code
word. Lengths alone define a canonical code, so nothing else is stored. A
block holds whole documents in ascending doc_id order and can be decoded
without any other block:

    first      ids of all documents before the block
    doc_ids    documents of the block, in order
    sizes      ids of each document
    starts     bit offset of every CHECKPOINT-th id of the block
    bits       code words, most significant bit first

The bit offsets let a reader decode all stretches between them side by side,
one table look-up per id.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.bpe import ChunkIds, Splitter, read_tokenizer
from playmart.llm.kernels import text_slices
from playmart.llm.scratch import new_path, written

MAX_BITS = 20
CHECKPOINT = 256
BLOCK_IDS = 1 << 16

_BLOCKS = "first long, doc_ids array<long>, sizes array<int>, starts array<int>, bits binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bit length of each id's code word: optimal under max_bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids cannot have code words of at most {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # Level by level: coins of this width, and pairs of the cheapest below.
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    take = 2 * len(weights) - 2
    for is_coin in reversed(levels):
        coins = int(is_coin[:take].sum())
        lengths[order[:coins]] += 1
        take = 2 * (take - coins)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words in order of (length, id), as the lengths imply."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    left = np.cumsum(1 << (MAX_BITS - widths)) - (1 << (MAX_BITS - widths))  # aligned to MAX_BITS
    codes[order] = (left >> (MAX_BITS - widths)).astype(np.uint64)
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every MAX_BITS-bit prefix: id * 32 + bits of its code word."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    table = np.repeat(order.astype(np.uint32) << 5 | lengths[order], 1 << (MAX_BITS - widths))
    return np.concatenate([table, np.zeros((1 << MAX_BITS) - len(table), np.uint32)])


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bit offsets of every CHECKPOINT-th id, and the packed code words."""
    width = lengths[ids].astype(np.int64)
    ends = np.cumsum(width)
    starts = ends - width
    words = np.zeros(int(ends[-1]) // 64 + 2 if len(ids) else 1, np.uint64)
    if len(ids):
        at, room = starts >> 6, 64 - (starts & 63) - width
        code = codes[ids]
        head = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64),
                        code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(at, prepend=-1))
        words[at[first]] = np.bitwise_or.reduceat(head, first)
        over = np.flatnonzero(room < 0)
        words[at[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return starts[::CHECKPOINT], words.astype(">u8").tobytes()


def unpack(bits: bytes, starts: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The n ids of a block; all stretches between checkpoints advance together."""
    stream = np.frombuffer(bits, np.uint8)
    stream = np.concatenate([stream, np.zeros(8, np.uint8)]).astype(np.uint32)
    # Four bytes from every byte position: any code word plus its 7-bit shift fits.
    window = stream[:-3] << 24 | stream[1:-2] << 16 | stream[2:-1] << 8 | stream[3:]
    at, out = starts.astype(np.int64), np.empty((CHECKPOINT, len(starts)), np.uint32)
    for step in range(min(CHECKPOINT, n)):
        live = len(starts) - (step >= (n - 1) % CHECKPOINT + 1)
        at = at[:live]
        found = table[window[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - MAX_BITS)]
        out[step, :live] = found >> 5
        at = at + (found & 31)
    return out.T.reshape(-1)[:n]


def _added(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sum of two arrays of counts, the shorter one filled up."""
    short, long = sorted((one, other), key=len)
    total = long.copy()
    total[: len(short)] += short
    return total


_encoders: dict[str, ChunkIds] = {}


def _library_encoder(spec: str) -> ChunkIds:
    """The tokenizers library's own model behind a cache of chunks."""
    if spec not in _encoders:
        tokenizer = Tokenizer.from_str(spec)
        model = tokenizer.model
        _encoders.clear()
        _encoders[spec] = ChunkIds(Splitter(json.loads(spec)), lambda piece: [t.id for t in model.tokenize(piece)])
    return _encoders[spec]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text of docs, end each document with end_id, and write token files to `path`.

    Documents are in ascending doc_id order, NULL ids first; rows with equal
    ids follow each other in an order fixed by their text. NULL and empty
    texts hold the end id only. Columns other than doc_id and text are left out.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        from pyspark import TaskContext

        part, first, ids_of = TaskContext.get().partitionId(), 0, _library_encoder(spec.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for lo, hi, _, _ in text_slices(batch.column(1), 1 << 20):
                ids = [ids_of.text(t or "") + end for t in batch.column(1)[lo:hi].to_pylist()]
                sizes = np.array([len(i) // 4 for i in ids])
                firsts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                seen = _added(seen, np.bincount(np.frombuffer(b"".join(ids), "<u4")))
                # The last row of a batch carries the counts of its ids.
                counts = [None] * (hi - lo)
                if hi == batch.num_rows:
                    counts[-1] = seen.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(hi - lo, part), pa.int32()), pa.array(firsts, pa.int64()), batch.column(0)[lo:hi],
                     pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], ["part", "first", "doc_id", "ids", "counts"])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    encoded = written(ordered.mapInArrow(encode, "part int, first long, doc_id long, ids binary, counts binary"), "token-ids")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total = _added(total, np.frombuffer(counts, np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    # One row per id of the vocabulary and one per partition: small whatever the corpus.
    counted = encoded.select("counts").where("counts is not null").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max([end_id, *(r.id for r in counted)]), np.int64)
    counts[[r.id for r in counted]] = [r.n for r in counted]
    parts = sorted(encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).collect())
    before = dict(zip([p.part for p in parts], np.cumsum([0, *(p.n for p in parts)]).tolist()))

    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def block(rows):
        own = np.frombuffer(b"".join(r[3] for r in rows), "<u4")
        starts, bits = pack(own, code.value[1], code.value[0])
        return before[rows[0][0]] + rows[0][1], [r[2] for r in rows], [len(r[3]) // 4 for r in rows], starts.tolist(), bits

    def blocks(batches):
        rows, held, due = [], 0, None
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (held >= BLOCK_IDS or (row[0], row[1]) != due):
                    out.append(block(rows))
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3]) // 4
                due = row[0], row[1] + len(row[3]) // 4
            if out:
                yield _block_batch(out)
        if rows:
            yield _block_batch([block(rows)])

    encoded.drop("counts").mapInArrow(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _block_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["first", "doc_ids", "sizes", "starts", "bits"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): one row per document; ids are little-endian unsigned 32-bit integers.

    `start` counts the ids of all documents before it.
    """
    lengths = spark.read.parquet(f"{path}/code").first().lengths
    code = spark.sparkContext.broadcast(np.frombuffer(bytes(lengths), np.uint8))

    def decode(batches):
        table = decoding_table(code.value)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = unpack(row["bits"], np.array(row["starts"]), int(sizes.sum()), table).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - sizes, pa.int64()),
                     pa.array([ids[4 * (e - n): 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    return spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_checksums(spark: SparkSession, source: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = new_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{source}/documents.parquet"), path, read_tokenizer(tokenizer), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
