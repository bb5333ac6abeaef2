"""Alignment of two tokenizers over the bytes of the same texts.

Tokenizer A is a byte-level one of the tokenizers library, B a SentencePiece model. Each
token covers a range of the text's bytes. The token-byte incidence matrices of both, in
compressed rows, are multiplied row by row (Gustavson's product): A times the transpose of B
holds, for each pair of tokens, the bytes that they share. Where tokens of both end at the same
byte, the text is cut into groups, and the product of the token-group incidence matrices pairs
all tokens that share a group. Two overlapping tokens that end together are linked.

Both tokenizers always part a text before a space that follows a visible letter, so a text is
cut there into words, and each distinct word is aligned once for all its occurrences. No text
is shuffled. Only linked pairs are counted over the whole corpus; one token of such a pair ends
with the other, so that their number has a bound which the two vocabularies alone set.

Null and empty texts, and texts that a tokenizer does not give back byte by byte (for example
with ``▁``, which stands for a space), have no tokens: their numbers are 0 and ``groups_sha256``
is empty. Repeated rows are aligned each for itself and all count. An empty table gives none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lampyris.llm.pieces import SPACE, model_file
from lampyris.llm.token_files import gathered, tokenizer_definition
from lampyris.llm.words import Texts, among, slices, with_text_columns

# Distinct words whose alignment a worker remembers at most, with some hundred bytes for each.
REMEMBERED = 2_000_000
# What is added up over the words of a text, in the order of the result's columns.
SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps", "n_shared")


@dataclass
class Matrix:
    """A sparse matrix in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_ones(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> Matrix:
        """Ones at the given places, whose rows ascend."""
        return cls(np.searchsorted(rows, np.arange(n_rows + 1)), columns, np.ones(len(columns), np.int64))

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Matrix) -> Matrix:
        """Gustavson's product: row i adds up the other's rows named by the columns of row i."""
        lengths = np.diff(other.starts)[self.columns]
        columns = gathered(other.columns, other.starts[self.columns], lengths)
        values = np.repeat(self.values, lengths) * gathered(other.values, other.starts[self.columns], lengths)
        rows = np.repeat(self.rows(), lengths)
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(rows) != 0) | (np.diff(columns) != 0)
        at = np.flatnonzero(new)
        summed = np.add.reduceat(values[order], at) if len(at) else values
        return Matrix(np.searchsorted(rows[at], np.arange(len(self.starts))), columns[at], summed)


class Vocabulary:
    """The bytes of every token, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return gathered(self.data, self.starts[ids], self.lengths[ids])


def byte_level(tokenizer: Tokenizer) -> Vocabulary:
    """A byte-level vocabulary writes visible Latin-1 bytes as themselves, the others from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return Vocabulary(tokens)


def piece_level(processor: SentencePieceProcessor) -> Vocabulary:
    """A piece stands for its text with spaces for ``▁``, a byte piece for its byte, a control piece for nothing."""

    def spelled(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        if processor.is_control(i) or processor.is_unknown(i):
            return b""
        return bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()

    return Vocabulary([spelled(i) for i in range(processor.get_piece_size())])


def endings(a: Vocabulary, b: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of ids of which one token ends with the other, in ascending order."""
    found = []
    for longer, shorter, turned in ((a, b, False), (b, a, True)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter.tokens):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(longer.tokens):
            for start in range(len(token)):
                found += [(j, i) if turned else (i, j) for j in ids.get(token[start:], ())]
    pairs = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
    return pairs[:, 0], pairs[:, 1]


class Aligner:
    """Aligns texts word by word and remembers the words seen before."""

    def __init__(self, tokenizer: str, model: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.processor = SentencePieceProcessor(model_proto=model)
        self.a, self.b = byte_level(self.tokenizer), piece_level(self.processor)
        self.pair_a, self.pair_b = endings(self.a, self.b)
        self.codes = self.pair_a * len(self.b.tokens) + self.pair_b
        # A piece with a space inside would reach over the end of a word.
        self.parted = not any(b" " in t.lstrip(b" ") for t in self.b.tokens)
        self.forget()

    def forget(self) -> None:
        self.known, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.restored = np.zeros(0, bool)
        self.sums = np.zeros((0, len(SUMS)), np.int32)
        self.link_starts, self.links = np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.groups = pa.array([], pa.string())

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Align words, each of which begins with a space."""
        data = np.frombuffer("".join(words).encode(), np.uint8)
        lengths = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        sides = []
        restored = np.ones(len(words), bool)
        for vocabulary, found in (
            (self.a, [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]),
            (self.b, self.processor.encode([w[1:] for w in words], num_threads=1)),
        ):
            n = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.int64, int(n.sum()))
            owner = np.repeat(np.arange(len(words)), n)
            restored &= np.bincount(owner, vocabulary.lengths[ids], len(words)).astype(np.int64) == lengths
            sides.append((vocabulary, ids, owner))
        for vocabulary, ids, owner in sides:  # equal lengths first, then equal bytes
            same = restored[owner]
            wrong = vocabulary.spelled(ids[same]) != data[np.repeat(restored, lengths)]
            restored[np.repeat(np.flatnonzero(restored), lengths[restored])[wrong]] = False
        (a, b), (owner_a, owner_b) = zip(*((ids[restored[owner]], owner[restored[owner]]) for _, ids, owner in sides))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        size = int(ends_a[-1]) if len(ends_a) else 0

        every = np.arange(size)
        covers_a = Matrix.of_ones(np.searchsorted(ends_a, every, "right"), every, len(a))
        covered_b = Matrix.of_ones(every, np.searchsorted(ends_b, every, "right"), size)
        overlaps = covers_a.times(covered_b)
        left, right = overlaps.rows(), overlaps.columns
        together = ends_a[left] == ends_b[right]

        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        shared = Matrix.of_ones(np.arange(len(a)), group_a, len(a)).times(
            Matrix.of_ones(group_b, np.arange(len(b)), len(cuts))
        )
        owner_of_group = owner_a[np.searchsorted(ends_a, cuts)]
        links = np.searchsorted(self.codes, a[left[together]] * len(self.b.tokens) + b[right[together]])
        owner_of_link = owner_a[left[together]]

        owners = (owner_a, owner_b, owner_of_group, owner_of_link, owner_a[left], owner_a[shared.rows()])
        sums = np.stack([np.bincount(o, minlength=len(words)) for o in owners], axis=1)

        def listed(values: pa.Array, owner: np.ndarray, n: int, between: str) -> pa.Array:
            offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
            return pc.binary_join(pa.ListArray.from_arrays(offsets, values), between)

        in_group = [listed(pa.array(ids).cast(pa.string()), g, len(cuts), ",") for ids, g in ((a, group_a), (b, group_b))]
        groups = listed(pc.binary_join_element_wise(*in_group, "|"), owner_of_group, len(words), ";")

        at = np.searchsorted(self.known, hashes)  # both are sorted and stay so
        self.known = np.insert(self.known, at, hashes)
        self.row = np.insert(self.row, at, len(self.restored) + np.arange(len(words), dtype=np.int32))
        self.restored = np.append(self.restored, restored)
        self.sums = np.concatenate([self.sums, sums.astype(np.int32)])
        self.link_starts = np.append(self.link_starts, len(self.links) + np.cumsum(sums[:, 3]))
        self.links = np.append(self.links, links.astype(np.int32))
        self.groups = pa.concat_arrays([self.groups, groups])

    def rows_of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The remembered row of every word, where each text's words begin, and which texts have tokens."""
        filled = pc.not_equal(pc.binary_length(column.cast(pa.large_string())), 0).fill_null(False)
        plain = column.cast(pa.large_string()).fill_null("")
        begun = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), plain, pa.scalar("", pa.large_string()))
        texts = Texts(pc.if_else(filled, begun, pa.scalar("", pa.large_string())))
        data, bounds = texts.data, texts.bounds
        opens = np.zeros(len(data), bool)
        if self.parted:
            opens[1:] = (data[:-1] > 32) & (data[:-1] < 127)
            opens[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
            opens &= data == 32
            opens[bounds[1:][bounds[1:] > 0] - 1] = False  # a last space stays with the word before it
        opens[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, firsts, where = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~among(keys, self.known))
        if len(new):
            raw = data.tobytes()
            self.learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in firsts[new]])
        rows = self.row[np.searchsorted(self.known, keys)][where] if len(keys) else np.zeros(0, np.int64)
        first = np.searchsorted(starts, bounds)
        lost = np.concatenate([[0], np.cumsum(~self.restored[rows])])
        return rows, first, filled.to_numpy(zero_copy_only=False) & (lost[first[1:]] == lost[first[:-1]])

    def links_in(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of remembered words, one word after the other, and how many each word has."""
        starts = self.link_starts[rows]
        lengths = self.link_starts[rows + 1] - starts
        return gathered(self.links, starts, lengths), lengths

    def count_links(self, column: pa.Array, totals: np.ndarray) -> None:
        """Add to ``totals`` how often the texts link each pair."""
        rows, first, whole = self.rows_of(column)
        rows, times = np.unique(rows[np.repeat(whole, np.diff(first))], return_counts=True)
        links, lengths = self.links_in(rows)
        np.add.at(totals, links, np.repeat(times, lengths))

    def align(self, column: pa.Array, counts: np.ndarray, best: np.ndarray) -> list:
        """For each text its sums, its best links, the sum of its links' counts, and the digest of its groups."""
        rows, first, whole = self.rows_of(column)
        mine, where = np.unique(rows, return_inverse=True)
        links, lengths = self.links_in(mine)
        ends = np.cumsum(lengths)

        def added(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return sums[ends] - sums[starts]

        of_word = [*self.sums[mine].T, added(best[links], ends - lengths, ends), added(counts[links], ends - lengths, ends)]
        totals = [np.where(whole, added(w[where], first[:-1], first[1:]), 0) for w in of_word]
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), self.groups.take(pa.array(rows))), ";")
        digests = [hashlib.sha256(g.as_buffer()).hexdigest() if w else "" for g, w in zip(groups, whole.tolist())]
        return [*totals, digests]


_aligners: dict[tuple[str, bytes], Aligner] = {}


def aligner(tokenizer: str, model: bytes) -> Aligner:
    """The worker's aligner of two tokenizers, kept between tasks."""
    if (tokenizer, model) not in _aligners:
        _aligners.clear()
        _aligners[tokenizer, model] = Aligner(tokenizer, model)
    return _aligners[tokenizer, model]


def link_counts(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """How many links of all texts hold each pair of token ids: pair (its place among ``endings``), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = aligner(tokenizer, model)
        totals = np.zeros(len(mine.codes), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                mine.count_links(part.column("text"), totals)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Add to documents with a text the numbers in ``SUMS``, n_best, count_sum and groups_sha256.

    ``n_a`` and ``n_b`` are the tokens; ``n_overlaps`` the pairs with a byte in common; ``n_shared``
    the pairs in one group; ``n_links`` the overlapping pairs that end together; ``count_sum`` how
    often the linked pairs are linked in all texts; ``n_best`` the links than which no other pair
    with their B id is linked more often. The digest is that of the ids, group by group:
    ``a1,a2|b1;a3|b2,b3``.
    """
    here = Aligner(tokenizer, model)
    counts, highest = np.zeros(len(here.codes), np.int64), np.zeros(len(here.b.tokens), np.int64)
    # At most as many rows as there are pairs of which one token ends with the other.
    for pair, n in link_counts(docs, tokenizer, model).collect():
        counts[pair] = n
    np.maximum.at(highest, here.pair_b, counts)
    best = counts == highest[here.pair_b]
    added = ", ".join(f"{name} long" for name in (*SUMS, "n_best", "count_sum")) + ", groups_sha256 string"
    return with_text_columns(docs, added, lambda part: aligner(tokenizer, model).align(part.column("text"), counts, best))


def alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokenizer of TOKENIZER_DIR over every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return align(docs, tokenizer_definition(), model_file()).drop("text")
