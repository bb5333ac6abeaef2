"""Remove passages that recur anywhere in the documents, by automata over their words.

A window of ``WINDOW`` words recurs if the same words also start at another place, in the same
document or another. Every word that such a window covers is removed.

1. In each window the ``ANCHOR`` words with the least hash are its anchor, whatever stands
   around the window. A window can only recur if its anchor does, which leaves few to compare.
2. Windows with recurring anchors are counted by their whole content; those found twice or
   more are confirmed. Neighbouring ones make up a passage.
3. The passages of each shard of documents are compiled into one Aho-Corasick automaton. It
   reads the shard's documents and marks every occurrence.

Words are runs of characters other than white space, compared as they are. Null and empty
texts, and texts shorter than a window, keep all their words. Repeated rows recur, and lose
all windows they share. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm.words import Texts, among, slices

WINDOW = 35
ANCHOR = 16


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (``pick``) of each ``size`` values in a row."""
    reach = 1
    while 2 * reach <= size:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def window_anchors(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, content hash and anchor hash of every window."""
    at, content = texts.windows(WINDOW, words)
    if not len(at):
        return at, content, content
    place, grams = texts.windows(ANCHOR, words)
    dense = np.full(len(words), 2**64 - 1, np.uint64)
    dense[place] = grams
    return at, content, sliding(dense, WINDOW - ANCHOR + 1, np.minimum)[at]


def apart(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return hashes ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def anchors(docs: DataFrame) -> DataFrame:
    """The anchors of each document and at how many places each stands: row, anchor, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                words = texts.word_hashes()
                at, _, chosen = window_anchors(texts, words)
                wanted = np.unique(apart(chosen, texts.text_of_word[at]))
                place, grams = texts.windows(ANCHOR, words)
                owner = texts.text_of_word[place]
                held = among(apart(grams, owner), wanted)
                owner, grams = owner[held], grams[held]
                _, first, n = np.unique(apart(grams, owner), return_index=True, return_counts=True)
                rows = part.column("row").take(pa.array(owner[first]))
                anchor = pa.array(grams[first].view(np.int64))
                yield pa.RecordBatch.from_arrays([rows, anchor, pa.array(n.astype(np.int32))], ["row", "anchor", "n"])

    return docs.mapInArrow(run, "row long, anchor long, n int")


def windows(suspects: DataFrame) -> DataFrame:
    """The windows whose anchor recurs: row, content, at. ``suspects`` has row, text and anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                at, content, chosen = window_anchors(texts, texts.word_hashes())
                known = part.column("anchors")
                keys = known.flatten().to_numpy().view(np.uint64)
                keys = np.sort(apart(keys, np.repeat(np.arange(len(texts)), known.value_lengths().to_numpy())))
                owner = texts.text_of_word[at]
                mine = among(apart(chosen, owner), keys)
                at, content, owner = at[mine], content[mine], owner[mine]
                rows = part.column("row").take(pa.array(owner))
                places = (at - texts.first[owner]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows, pa.array(content.view(np.int64)), pa.array(places)], ["row", "content", "at"])

    return suspects.mapInArrow(run, "row long, content long, at int")


def _marked(texts: Texts, confirmed: pa.Array) -> np.ndarray:
    """Which words lie in an occurrence of a confirmed passage."""
    covered = np.zeros(len(texts.starts) + 1, np.int64)
    lengths = confirmed.value_lengths().fill_null(0).to_numpy()
    if not lengths.sum():
        return covered[:-1] > 0
    # Words become single characters, so that a text is a string; surrogates are left out.
    _, number = np.unique(texts.word_hashes(), return_inverse=True)
    letters = (number + 1 + (number >= 0xD7FF) * 0x800).astype("<u4")
    text = [letters[a:b].tobytes().decode("utf-32-le") for a, b in zip(texts.first, texts.first[1:])]

    owner = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((starts := confirmed.flatten().to_numpy(), owner))
    owner, starts = owner[order], starts[order]
    new = np.ones(len(owner) + 1, bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (starts[1:] > starts[:-1] + 1)
    opens = np.flatnonzero(new)
    automaton = ahocorasick.Automaton()
    for a, b in zip(opens, opens[1:]):
        passage = text[owner[a]][starts[a] : starts[b - 1] + WINDOW]
        automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    for i in np.unique(owner):
        for end, length in automaton.iter(text[i]):
            covered[texts.first[i] + end + 1 - length] += 1
            covered[texts.first[i] + end + 1] -= 1
    return np.cumsum(covered)[:-1] > 0


def remove_recurring(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the words of recurring windows: doc_id, n_words, n_removed,
    and text, the words kept with one space between them."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    found = anchors(rows.select("row", "text"))
    again = found.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    listed = found.select("row", "anchor").join(again, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))
    # Both joins of the texts take the same columns, so that Spark shuffles the texts once.
    seen = windows(rows.join(listed, "row"))
    twice = seen.groupBy("content").agg(F.count("*").alias("total")).where("total > 1")
    confirmed = seen.join(twice, "content").groupBy("row").agg(F.collect_set("at").alias("confirmed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                removed = _marked(texts, part.column("confirmed"))
                data, kept = texts.data.tobytes(), []
                for a, b in zip(texts.first, texts.first[1:]):
                    left = np.flatnonzero(~removed[a:b]) + a
                    kept.append(b" ".join([data[x:y] for x, y in zip(texts.starts[left], texts.ends[left])]).decode())
                sums = np.concatenate([[0], np.cumsum(removed, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts.n_words.astype(np.int64)), pa.array(np.diff(sums[texts.first])), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return rows.join(confirmed, "row", "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string"
    )


def passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to recurring passages, and a digest of what it keeps."""
    cleaned = remove_recurring(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
