"""SentencePiece encoding and decoding as a relational lattice.

Texts are cut into words, and the distinct words of a block of documents into all substrings of
bounded length. An equi-join with the piece table keeps those that are pieces: the edges of
the word's lattice. Grouped by word, they are folded by a higher-order aggregate into the
word's segmentation, which every document of the block then looks up. Words that several of the
first blocks share are folded once for all, so that a block only adds what is rare.

The fold follows the model's own rule. A BPE model joins two neighbouring parts whenever they
make a piece, the piece of the highest score first and from the left. One pass over the edges
in that order is enough, because a piece's parts always score higher than the piece.

A space becomes ``▁``, and one more is put before the text. A word is a run of characters in
which every neighbouring pair occurs in some piece, so that no piece reaches beyond it. What
has no piece is spelled in byte pieces. Decoding returns every text, but for ``▁`` itself, which
stands for a space.

Null and empty texts have no pieces and decode to an empty text. Repeated rows are encoded
alike. An empty table gives none. The time to fold a word grows with the square of its length,
so a word of more than ``LONGEST_WORD`` characters, as in a text without spaces, is left to the
library, whose time grows with the length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from lampyris.llm.token_files import gathered
from lampyris.llm.words import Texts, among, slices

SPACE = "▁"
# Text of the documents that share one lookup; a block is in one worker's memory.
BLOCK_BYTES = 8_000_000
# Text cut into words at once, which takes some hundred bytes for each.
SLICE_BYTES = 250_000
# Pieces that are decoded at once.
DECODED_PIECES = 100_000
# Blocks from which the common words are taken; their text bounds how many there are.
COMMON_BLOCKS = 12
LONGEST_WORD = 1000
# Stands between the words of a list; no piece of a model holds it, so no word of two characters does.
BETWEEN = "\0"


class Pieces:
    """A model's pieces: their texts by id, and which bytes stand side by side in them."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        self.texts = [b"" if processor.is_control(i) else processor.id_to_piece(i).encode() for i in every]
        self.bytes = [0] * 256
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.joined = np.zeros((256, 256), bool)
        for i in every:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(piece[1:-1], 16)])
            elif not processor.is_control(i) and not processor.is_unknown(i):
                self.ids[piece], self.scores[piece] = i, processor.get_score(i)
                for a, b in zip(piece, piece[1:]):
                    self.joined[a.encode()[-1], b.encode()[0]] = True
        self.longest = max(map(len, self.ids))

    def table(self, spark: SparkSession) -> DataFrame:
        """Pieces of two characters or more in the order in which they are joined: piece, rank."""
        order = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -self.scores[p])
        return spark.createDataFrame(pa.table({"piece": order, "rank": pa.array(range(len(order)), pa.int64())}))

    def spelled(self, word: str, ends: str) -> list[int]:
        """The ids of a word whose parts begin where ``ends`` has a 1."""
        found, start = [], 0
        while start < len(word):
            end = ends.index("1", start + 1)
            piece = self.ids.get(word[start:end])
            found += [piece] if piece is not None else [self.bytes[b] for b in word[start:end].encode()]
            start = end
        return found

    def spelled_all(self, words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words (word, ends), one after the other, and how many each has."""
        flat, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for batch in words.to_batches(max_chunksize=10_000):  # lists of numbers take much memory
            ids = [self.spelled(w, e) for w, e in zip(batch.column("word").to_pylist(), batch.column("ends").to_pylist())]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter((i for x in ids for i in x), np.int32, int(lengths[-1].sum())))
        return np.concatenate(flat), np.concatenate(lengths)


def runs(column: pa.Array, joined: np.ndarray) -> tuple[Texts, np.ndarray, np.ndarray]:
    """The texts with marked spaces, and where their words start and end."""
    marked = pc.replace_substring(column.fill_null("").cast(pa.large_string()), " ", SPACE)
    filled = pc.not_equal(pc.binary_length(marked), 0)
    texts = Texts(pc.if_else(filled, pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), marked, pa.scalar("", pa.large_string())), marked))
    data = texts.data
    opens = np.zeros(len(data), bool)
    opens[1:] = ~joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    space = np.zeros(len(data) + 3, bool)
    mark = SPACE.encode()
    space[: max(len(data) - 2, 0)] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    opens[3:] &= ~(space[3:-3] & space[: len(data) - 3])  # spaces in a row stay together
    opens[3:] |= space[3:-3] & ~space[: len(data) - 3]
    opens[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    return texts, starts, np.append(starts[1:], len(data))[: len(starts)]


def segmented(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Fold each word's lattice: block, word, and ends, with a 1 wherever a part begins or ends.

    ``words`` has block and word, each pair once, and is partitioned by block. Words without an
    edge are left out.
    """
    spark, size = words.sparkSession, F.length("word")
    starts = F.explode(F.sequence(F.lit(0), size - 2))
    ends = F.explode(F.sequence(F.col("start") + 2, F.least(size, F.col("start") + pieces.longest)))
    substrings = words.where(size > 1).select("block", "word", starts.alias("start"))
    substrings = substrings.select("block", "word", "start", ends.alias("end"))
    substrings = substrings.withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    # An edge is one number, which sorts by rank and then from the left.
    edge = F.expr("rank * 1099511627776 + start * 1024 + (end - start)")
    edges = substrings.join(F.broadcast(pieces.table(spark)), "piece").select("block", "word", edge.alias("edge"))

    def join_parts(ends, edge):
        start = F.shiftright(edge, 10).bitwiseAND(F.lit(2**30 - 1)).cast("int")
        length = edge.bitwiseAND(F.lit(1023)).cast("int")
        part = F.substring(ends, start + 1, length + 1)
        two = part.startswith("1") & part.endswith("1") & (F.replace(part, F.lit("0"), F.lit("")) == "111")
        return F.when(two, F.overlay(ends, F.repeat(F.lit("0"), length - 1), start + 2)).otherwise(ends)

    # The word comes first because sorting compares the first key fastest.
    grouped = edges.groupBy("word", "block").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    folded = F.aggregate("edges", F.repeat(F.lit("1"), size + 1), join_parts)
    return grouped.select("block", "word", folded.alias("ends"))


class Folded:
    """The ids of many words, found by the hashes of the words."""

    def __init__(self, words: pa.Table, pieces: Pieces):
        texts = [Texts(b.column("word")) for b in words.to_batches(max_chunksize=10_000)]
        keys = np.concatenate([np.zeros(0, np.uint64), *(t.hashes(t.bounds[:-1], t.bounds[1:]) for t in texts)])
        self.ids, lengths = pieces.spelled_all(words)
        order = np.argsort(keys)
        self.keys, self.starts, self.lengths = keys[order], (np.cumsum(lengths) - lengths)[order], lengths[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are here, and their places."""
        there = among(keys, self.keys)
        return there, np.searchsorted(self.keys, keys[there])


def whole_word(word: str, processor: SentencePieceProcessor) -> list[int]:
    """The library's ids of a word, without the space that it puts before a text."""
    if word.startswith(SPACE):
        return processor.encode(word[1:])
    return processor.encode("\n" + word)[len(processor.encode("\n")) :]  # no piece reaches over a line break


def block_numbers(spark: SparkSession, n: int) -> list[int]:
    """Numbers for n blocks of which a shuffle into n partitions puts each in a partition of its own."""
    tried = spark.range(40 * n).select(F.col("id").cast("int").alias("block"))
    placed = tried.groupBy(F.pmod(F.hash("block"), F.lit(n)).alias("partition")).agg(F.min("block").alias("block"))
    return sorted(r.block for r in placed.collect())


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``pieces``, the ids of the model's pieces, to documents with a text."""
    spark, pieces = docs.sparkSession, Pieces(model)
    kept = [f for f in docs.schema if f.name.lower() not in ("pieces", "_block")]
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + volume // BLOCK_BYTES
    numbers = block_numbers(spark, n)
    place = F.pmod(F.xxhash64(*[f.name for f in kept if f.name.lower() in ("doc_id", "text")]), F.lit(len(numbers))).cast("int")
    block = F.split(F.lit(",".join(map(str, numbers))), ",")[place].cast("int")
    blocks = docs.select(*[f.name for f in kept], block.alias("_block")).repartition(n, "_block")

    def word_lists(blocks: DataFrame, known: np.ndarray) -> DataFrame:
        """The distinct words of each block but for the known ones, some in each row: block, words."""

        def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[int, np.ndarray] = {}
            for batch in batches:
                for number in pc.unique(batch.column("_block")).to_pylist():
                    rows = batch.filter(pc.equal(batch.column("_block"), number))
                    for part in slices(rows, "text", SLICE_BYTES):
                        texts, starts, ends = runs(part.column("text"), pieces.joined)
                        keys, first = np.unique(texts.hashes(starts, ends), return_index=True)
                        before = seen.get(number, np.zeros(0, np.uint64))
                        new = ~np.isin(keys, before, assume_unique=True) & ~among(keys, known)
                        seen[number] = np.concatenate([before, keys[new]])
                        data = texts.data.tobytes()
                        words = [data[starts[i] : ends[i]].decode() for i in first[new]]
                        listed = BETWEEN.join(w for w in words if 1 < len(w) <= LONGEST_WORD)
                        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([listed])], ["block", "words"])

        return blocks.mapInArrow(distinct, "block int, words string")

    word = F.explode(F.split("words", BETWEEN)).alias("word")
    sample = word_lists(blocks.where(F.col("_block").isin(numbers[:COMMON_BLOCKS])).select("text", "_block"), np.zeros(0, np.uint64))
    shared = sample.select(word).groupBy("word").count().where("count > 1")
    common = Folded(segmented(shared.select(F.lit(0).alias("block"), "word"), pieces).select("word", "ends").toArrow(), pieces)
    words = word_lists(blocks, common.keys).repartition(n, "block").select("block", word)
    schema = StructType([*kept, StructField("pieces", ArrayType(IntegerType()))])

    def look_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        rare, processor = Folded(found, pieces), None
        out = []
        for batch in rows.combine_chunks().to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                texts, starts, ends = runs(part.column("text"), pieces.joined)
                mine, first, where = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
                begin, size = np.zeros(len(mine), np.int64), np.zeros(len(mine), np.int64)
                values, missing = [], np.ones(len(mine), bool)
                for folded in (common, rare):
                    there, at = folded.find(mine)
                    begin[there], size[there] = sum(map(len, values)) + folded.starts[at], folded.lengths[at]
                    missing &= ~there
                    values.append(folded.ids)
                # Words without an edge are spelled by their characters.
                data, own = texts.data.tobytes(), []
                for w in (data[starts[i] : ends[i]].decode() for i in first[missing]):
                    if len(w) > LONGEST_WORD:
                        processor = processor or SentencePieceProcessor(model_proto=model)
                        own.append(whole_word(w, processor))
                    else:
                        own.append(pieces.spelled(w, "1" * (len(w) + 1)))
                size[missing] = [len(ids) for ids in own]
                begin[missing] = sum(map(len, values)) + np.cumsum(size[missing]) - size[missing]
                values.append(np.array([i for ids in own for i in ids], np.int32))
                sums = np.concatenate([[0], np.cumsum(size[where])])
                offsets = sums[np.searchsorted(starts, texts.bounds)].astype(np.int32)
                ids = gathered(np.concatenate(values), begin[where], size[where]).astype(np.int32)
                out.append(pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.ListArray.from_arrays(offsets, ids)], schema.names))
        return pa.Table.from_batches(out)

    lattice = segmented(words, pieces).groupBy("block")
    return blocks.groupBy("_block").cogroup(lattice).applyInArrow(look_up, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that the ids in ``pieces`` spell; null pieces spell an empty one."""
    spelled = [t.replace(SPACE.encode(), b" ") for t in Pieces(model).texts]
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(spelled), np.uint8)
    kept = [f for f in encoded.schema if f.name.lower() != "decoded"]
    positions = [i for i, f in enumerate(encoded.schema) if f.name.lower() != "decoded"]
    place = [f.name.lower() for f in kept].index("pieces")

    def texts(pieces: pa.Array) -> list[str]:
        ids = pieces.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])
        raw = gathered(data, starts[ids], lengths[ids]).tobytes()
        cuts = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).fill_null(0))])].tolist()
        return [raw[a:b].decode("utf-8", "replace")[1:] for a, b in zip(cuts, cuts[1:])]  # without the first space

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            many = np.cumsum(pc.list_value_length(batch.column(positions[place])).fill_null(0).to_numpy()) // DECODED_PIECES
            cuts = [0, *(np.flatnonzero(np.diff(many)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                columns = [part.column(i) for i in positions]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts(columns[place]), pa.string())], [*(f.name for f in kept), "decoded"])

    return encoded.mapInArrow(run, StructType([*kept, StructField("decoded", StringType())]))


def model_file(path: str | None = None) -> bytes:
    """A model's bytes; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = model_file()
    same = F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit(SPACE), F.lit(" "))
    return decode(encode(docs, model), model).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("restored"))
