"""Token ids on disk: fixed-size blocks, transposed into planes and compressed.

Documents are encoded in ascending order of their ids, each followed by an end id, into one
stream. The stream is cut into blocks of ``BLOCK_IDS``; a block is transposed into bit or
byte planes (all lowest bits or bytes first, then the next), and each plane is compressed
with zstandard. High planes hold little information and nearly vanish.

The files are Parquet, so that Spark writes and commits them wherever the folder lies:

- rows of kind ``block``: part, number, start (first id within the part), n (ids), planes.
  Without ``planes`` these rows are the block index.
- rows of kind ``document``: part, number, doc_id, start, n (with the end id).

Parts follow one another in the order of their numbers. A null text is encoded as an empty
one, and an empty one as its end id alone. Rows with a null id come first; rows that share
an id are kept, each for itself, in the order of their texts. An empty table has no blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lampyris.llm.words import Texts, among, slices
from lampyris.session import new_folder

BLOCK_IDS = 65_536
PLANE_BITS = 8
END_ID = 0
FILE_ROWS = "kind string, part int, number long, doc_id long, start long, n long, planes array<binary>"
# Distinct pieces of text whose ids a worker remembers at most.
REMEMBERED = 3_000_000


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    A piece begins with a space that follows a visible ASCII or two-byte letter. The
    tokenizer's own split always parts the text there, so that encoding each piece alone
    gives the ids of the whole text. A special token's string has no space and stays whole; it
    gets that token's id, as in the library.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
        at = np.searchsorted(self.known, hashes)  # both are sorted and stay so
        self.known = np.insert(self.known, at, hashes)
        self.starts, self.lengths = np.insert(self.starts, at, starts), np.insert(self.lengths, at, lengths)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by the end id, and how many each has."""
        texts = Texts(column)
        data, bounds = texts.data, texts.bounds
        before = np.zeros(len(data), bool)
        before[1:] = (data[:-1] > 32) & (data[:-1] < 127)
        before[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        opens = (data == 32) & before
        opens[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        keys, firsts, where = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~among(keys, self.known))
        if len(new):
            raw = data.tobytes()
            self.learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in firsts[new]])
        at = np.searchsorted(self.known, keys)[where]
        lengths = self.lengths[at]
        ids = gathered(self.ids, self.starts[at], lengths)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        first = np.searchsorted(starts, bounds)
        counts = sums[first[1:]] - sums[first[:-1]]
        return np.insert(ids, np.cumsum(counts), END_ID).astype(np.uint32), counts + 1


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def to_planes(ids: np.ndarray, bits: int = PLANE_BITS) -> list[bytes]:
    """The compressed planes of a block, lowest first; ``bits`` is 1 or 8."""
    pack = zstandard.ZstdCompressor(level=3).compress
    raw = ids.astype("<u4")
    if bits == 8:
        return [pack(np.ascontiguousarray(p)) for p in raw.view(np.uint8).reshape(-1, 4).T]
    return [pack(np.packbits((raw >> np.uint32(b)) & np.uint32(1) != 0)) for b in range(int(raw.max()).bit_length())]


def from_planes(planes: list[bytes], n: int, bits: int = PLANE_BITS) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    unpack = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(n, np.uint32)
    for i, plane in enumerate(planes):
        raw = np.frombuffer(unpack(plane), np.uint8)
        ids |= (np.unpackbits(raw, count=n) if bits == 1 else raw).astype(np.uint32) << np.uint32(i * bits)
    return ids


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, bits: int = PLANE_BITS) -> None:
    """Encode documents (doc_id, text) with the tokenizer definition and write the files."""

    def rows(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        encode, left, written, blocks, total, numbered = encoder(tokenizer).encode, [], 0, 0, 0, 0

        def block(ids: np.ndarray) -> dict:
            return dict(kind="block", part=part, number=blocks, start=written, n=len(ids), planes=to_planes(ids, bits))

        for batch in batches:
            for piece in slices(batch, "text"):
                ids, counts = encode(piece.column("text"))
                out = []
                for doc_id, n in zip(piece.column("doc_id").to_pylist(), counts.tolist()):
                    out.append(dict(kind="document", part=part, number=numbered, doc_id=doc_id, start=total, n=n))
                    numbered += 1
                    total += n
                left = np.concatenate([left, ids]).astype(np.uint32)
                for _ in range(len(left) // BLOCK_IDS):
                    out.append(block(left[:BLOCK_IDS]))
                    left, written, blocks = left[BLOCK_IDS:], written + BLOCK_IDS, blocks + 1
                yield out
        if len(left):
            yield [block(left)]

    schema = pa.schema(
        [("kind", pa.string()), ("part", pa.int32()), ("number", pa.int64()), ("doc_id", pa.int64())]
        + [("start", pa.int64()), ("n", pa.int64()), ("planes", pa.list_(pa.binary()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in rows(TaskContext.get().partitionId(), batches):
            yield pa.RecordBatch.from_pylist(out, schema)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, FILE_ROWS).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, bits: int = PLANE_BITS) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), n_tokens, ids (32-bit, little-endian)."""
    rows = spark.read.schema(FILE_ROWS).parquet(folder)
    documents = rows.where("kind = 'document'").select("part", "number", "doc_id", "start", "n")
    blocks = rows.where("kind = 'block'").select("part", F.col("start").alias("from"), F.col("n").alias("held"), "planes")
    parts = documents.groupBy("part").agg(F.sum("n").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))

    # The documents that lie in each block, wholly or in part, travel to it as lists.
    last = F.floor((F.col("start") + F.col("n") - 1) / BLOCK_IDS)
    listed = (
        documents.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_IDS), last)))
        .groupBy("part", (F.col("block") * BLOCK_IDS).alias("from"))
        .agg(F.collect_list(F.struct("number", "doc_id", "start", "n")).alias("documents"))
    )
    filled = blocks.join(listed, ["part", "from"])
    fields = pa.schema([(c, pa.int64()) for c in ("part", "number", "doc_id", "start", "n", "from")] + [("ids", pa.binary())])

    def pieces(whole: bool) -> DataFrame:
        """What each block holds of its documents: of those that lie in it wholly, or of the others."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    first, end, out = row["from"], row["from"] + row["held"], []
                    ids = from_planes(row["planes"], row["held"], bits).astype("<u4")
                    for d in row["documents"]:
                        a, b = max(first, d["start"]), min(end, d["start"] + d["n"])
                        if (b - a == d["n"]) == whole:
                            out.append(d | {"part": row["part"], "from": first, "ids": ids[a - first : b - first].tobytes()})
                    yield pa.RecordBatch.from_pylist(out, fields)

        return filled.mapInArrow(run, ", ".join(f"`{f.name}` {'binary' if f.name == 'ids' else 'long'}" for f in fields))

    in_order = F.array_sort(F.collect_list(F.struct("from", "ids")))
    joined = F.unhex(F.array_join(F.transform(in_order, lambda p: F.hex(p["ids"])), ""))
    crossing = pieces(False).groupBy("part", "number", "doc_id", "start", "n").agg(joined.alias("ids"))
    return (
        pieces(True)
        .drop("from")
        .unionByName(crossing)
        .join(parts, "part")
        .select("doc_id", (F.col("offset") + F.col("start")).alias("start"), F.col("n").alias("n_tokens"), "ids")
    )


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer's JSON text; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    files = new_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), files, tokenizer_definition())
    return read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
