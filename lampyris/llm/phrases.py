"""Phrases whose words occur together more often than their parts would suggest.

Every word is a suffix pointer: the start of a phrase that runs on to the end of its piece of
text, of which the first ``LONGEST`` words matter. Tasks first merge equal suffixes of their own
texts. A range partitioning by the leading words then brings suffixes with the same beginning
together, wherever they come from; a beginning that is too frequent for one partition goes on in
the next, split by its later words. Within a partition a multikey three-way quicksort parts the
suffixes by one word at a time: the size of an equal part is the count of the phrase that its
suffixes begin with, and parts that are too small are abandoned unsorted. Only the first and last
two-word beginnings of a partition may go on elsewhere; their counts are added up afterwards.

Words are compared by 64-bit hashes of their language and bytes. Texts are lower-cased from A to
Z, cut into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs.

Null and empty texts have no words, and a null language counts as ``und``. Repeated rows count as
often as they occur. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm.words import LOWER, Texts, mixed, slices
from lampyris.operators.ranking import ordered_positions
from lampyris.session import ensure_checkpoint_dir

LONGEST = 3
LEAST = 10
# A phrase goes when a longer one that holds it has this share of its occurrences, in percent.
COVERED = 50
PER_LANGUAGE = 2000
# Suffixes that a task merges at once; sorting them takes some 100 bytes for each.
MERGED = 1_500_000
# Text whose suffixes one partition sorts; each suffix takes some 30 bytes.
PARTITION_BYTES = 8_000_000
# Parts of this size or less are sorted at once instead of being parted further.
SMALL = 1 << 16

SUFFIX = [f"w{i}" for i in range(1, LONGEST + 1)]
_PLAIN = LOWER.copy()
_PLAIN[list(b".,;:!?\v\f\r")] = ord("\n")


def word_keys(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray]:
    """The words of texts (text, lang), a key for each that tells languages apart, and whether the next word follows it."""
    texts = Texts(batch.column("text"), table=_PLAIN)
    langs = Texts(batch.column("lang").fill_null("und"))
    lang = mixed(langs.hashes(langs.bounds[:-1], langs.bounds[1:]))  # not the hash that a word of this name has
    keys = mixed(texts.word_hashes() + np.repeat(lang, texts.n_words)).view(np.int64)
    keys[keys == 0] = 1  # 0 stands for no word
    piece = np.cumsum(texts.data == ord("\n"))[texts.starts]
    follows = np.zeros(len(keys), bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (np.diff(texts.text_of_word) == 0)
    return texts, keys, follows


def merged(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Equal suffixes as one, with the sum of their numbers."""
    order = np.lexsort(columns[::-1])  # neighbours that begin alike also take less room in a shuffle
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(c) != 0 for c in columns], axis=0)
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.add.reduceat(n[order], at) if len(at) else n


def suffixes(docs: DataFrame) -> DataFrame:
    """Suffixes of two words or more, cut off after ``LONGEST``, merged within each task: w1, w2, w3, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def out() -> pa.RecordBatch:
            columns = [np.concatenate([h.pop(0) for h in held]) for _ in SUFFIX]
            held.clear()
            columns, n = merged(columns, np.ones(len(columns[0]), np.int64))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, n)], [*SUFFIX, "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                _, keys, follows = word_keys(part)
                padded, goes_on = np.append(keys, [0, 0]), np.append(follows, [False, False])
                at = np.flatnonzero(follows)
                held.append([keys[at], padded[at + 1], np.where(goes_on[at + 1], padded[at + 2], 0)])
                if sum(len(h[0]) for h in held) > MERGED:
                    yield out()
        if held:
            yield out()

    return docs.select("text", "lang").mapInArrow(run, ", ".join(f"{w} long" for w in SUFFIX) + ", n long")


def words(docs: DataFrame) -> DataFrame:
    """Every word of each language with its number of occurrences: key, lang, word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def out(keys, langs, texts, n) -> pa.RecordBatch:
            columns = [pa.array(keys), pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                texts, keys, _ = word_keys(part)
                mine, first, n = np.unique(keys, return_index=True, return_counts=True)
                new = first[~np.isin(mine, known, assume_unique=True)]
                raw, langs = texts.data.tobytes(), part.column("lang").fill_null("und").to_pylist()
                spelled = [raw[a:b].decode() for a, b in zip(texts.starts[new].tolist(), texts.ends[new].tolist())]
                # A word is spelled out when a task first meets it; its number follows at the end.
                yield out(keys[new], [langs[i] for i in texts.text_of_word[new].tolist()], spelled, np.zeros(len(new), np.int64))
                known, where = np.unique(np.concatenate([known, mine]), return_inverse=True)
                totals = np.bincount(where, np.concatenate([totals, n]), len(known)).astype(np.int64)
                if len(known) > MERGED:
                    yield out(known, [None] * len(known), [None] * len(known), totals)
                    known, totals = known[:0], totals[:0]
        yield out(known, [None] * len(known), [None] * len(known), totals)

    found = docs.select("text", "lang").mapInArrow(run, "key long, lang string, word string, n long")
    return found.groupBy("key").agg(F.max("lang").alias("lang"), F.max("word").alias("word"), F.sum("n").alias("n"))


def counted(columns: list[np.ndarray], n: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Phrases of two words or more that suffixes begin with, and their counts, if these are ``least`` or more.

    The first and last two-word beginnings in the order of the words are given whatever their count.
    """
    pointers, found = np.arange(len(n)), [(np.zeros((0, LONGEST), np.int64), np.zeros(0, np.int64))]

    def equal(at: np.ndarray, depth: int) -> None:
        """Note parts of equal suffixes, given by one pointer each, and their sizes."""
        sizes, first = at[:, 0], at[:, 1]
        keep = sizes >= least
        phrase = np.zeros((int(keep.sum()), LONGEST), np.int64)
        for i in range(depth + 1):
            phrase[:, i] = columns[i][first[keep]]
        found.append((phrase, sizes[keep]))

    parts = [(0, len(n), 0)]
    while parts:
        start, end, depth = parts.pop()
        mine = pointers[start:end]
        if not len(mine) or depth == LONGEST or n[mine].sum() < least:
            continue
        if len(mine) <= SMALL:
            mine = mine[np.lexsort([columns[i][mine] for i in range(LONGEST - 1, depth - 1, -1)])]
            new = np.zeros(len(mine), bool)
            new[0] = True
            sums = np.concatenate([[0], np.cumsum(n[mine])])
            for i in range(depth, LONGEST):
                new[1:] |= np.diff(columns[i][mine]) != 0
                at = np.flatnonzero(new)
                if i:
                    there = columns[i][mine[at]] != 0
                    equal(np.stack([sums[np.append(at[1:], len(mine))] - sums[at], mine[at]], axis=1)[there], i)
            continue
        keys = columns[depth][mine]
        pivot = np.sort(keys[:: max(len(keys) // 8, 1)])[4]
        below, same, above = mine[keys < pivot], mine[keys == pivot], mine[keys > pivot]
        pointers[start:end] = np.concatenate([below, same, above])
        a, b = start + len(below), start + len(below) + len(same)
        if depth and pivot:
            equal(np.array([[n[same].sum(), same[0]]]), depth)
        parts += [(start, a, depth), (b, end, depth)]
        if pivot:
            parts.append((a, b, depth + 1))

    phrases, sizes = (np.concatenate(c) for c in zip(*found))
    edges = {(w := extreme(columns[0]), extreme(columns[1][columns[0] == w])) for extreme in (np.min, np.max) if len(n)}
    for first, second in edges:
        other = (phrases[:, 0] != first) | (phrases[:, 1] != second) | (phrases[:, 2] != 0)
        size = n[(columns[0] == first) & (columns[1] == second)].sum()
        phrases, sizes = np.concatenate([phrases[other], [[first, second, 0]]]), np.append(sizes[other], size)
    return list(phrases.T), sizes


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Phrases of two to ``LONGEST`` words with ``least`` occurrences or more: w1, w2, w3 (0: none), n."""
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[b.column(i).to_numpy() for i in range(LONGEST + 1)] for b in batches]
        if held:
            *columns, n = (np.concatenate(c) for c in zip(*held))
            del held
            phrases, sizes = counted(columns, n, least)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*phrases, sizes)], [*SUFFIX, "n"])

    routed = suffixes(docs).repartitionByRange(1 + volume // PARTITION_BYTES, *SUFFIX)
    found = routed.mapInArrow(run, ", ".join(f"{w} long" for w in SUFFIX) + ", n long")
    return found.groupBy(*SUFFIX).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = LEAST, top: int = PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of a occurrences is cut in two parts with l and r occurrences; its score is
    ``floor(1000000 * a * a / (l * r))`` at the cut where that is lowest, the first one on a tie.
    n is the number of all words of the language. Phrases that mostly occur inside one longer
    phrase are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    every = words(docs).checkpoint()
    found = phrase_counts(docs, least).checkpoint()
    common = every.where(F.col("n") >= least)
    pairs, triples = found.where("w3 = 0").drop("w3"), found.where("w3 != 0")

    inside = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "n")
    longer = inside.groupBy("p.w1", "p.w2").agg(F.max("n").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= COVERED * F.col("n"), F.lit(False))
    kept = pairs.join(longer, ["w1", "w2"], "left").where(~covered).select("w1", "w2", F.lit(0).cast("long").alias("w3"), "n")

    def word(place: int) -> DataFrame:
        return common.select(F.col("key").alias(f"w{place}"), *([F.col("lang")] if place == 1 else []), F.col("word").alias(f"text{place}"), F.col("n").alias(f"n{place}"))

    def pair(a: str, b: str, name: str) -> DataFrame:
        return pairs.select(F.col("w1").alias(a), F.col("w2").alias(b), F.col("n").alias(name))

    two = kept.join(word(1), "w1").join(word(2), "w2")
    two = two.select("lang", F.concat_ws(" ", "text1", "text2").alias("phrase"), "n", F.array(F.struct(F.col("n1").alias("l"), F.col("n2").alias("r"))).alias("cuts"))
    three = triples.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    three = three.join(pair("w1", "w2", "front"), ["w1", "w2"]).join(pair("w2", "w3", "rest"), ["w2", "w3"])
    cuts = F.array(F.struct(F.col("n1").alias("l"), F.col("rest").alias("r")), F.struct(F.col("front").alias("l"), F.col("n3").alias("r")))
    three = three.select("lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "n", cuts.alias("cuts"))

    # Whole decimals of up to 38 digits keep the arithmetic exact.
    exact = "transform(cuts, (c, k) -> struct(cast((1000000BD * cast(n as decimal(16, 0)) * n) div (cast(c.l as decimal(19, 0)) * c.r) as long) as score, k, c.l, c.r))"
    scored = two.unionByName(three).withColumn("cut", F.array_min(F.expr(exact)))
    # A language may have any number of phrases, so they are ranked over all partitions.
    best = [F.col("cut.score").desc(), F.col("n").desc(), F.col("phrase")]
    ranked = ordered_positions(scored, best, ["lang"], position="rank").where(F.col("rank") <= top)
    totals = every.groupBy("lang").agg(F.sum("n").alias("words"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
