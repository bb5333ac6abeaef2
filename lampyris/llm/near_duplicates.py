"""Near-duplicate documents by SetSketch registers, checked on their full shingle sets.

A document's set holds its distinct shingles of ``WORDS`` words, lower-cased; a shorter text is
one shingle, and a text without words has none. The work goes in four steps:

1. Each set is sketched. A register holds the least of the shingles' hashes, taken as an
   exponentially distributed value and truncated to a scale of powers of ``BASE``. Registers of
   two sets merge by maxima and agree about as often as the sets overlap.
2. Documents with equal sets form a class, of which one member goes on. Registers are cut
   into bands; classes that agree on a band may be linked, and what such agreements connect
   is a cluster. Two sets at the threshold disagree on every band once in ten million times.
3. Within a cluster, the joint likelihood of two sketches tells which pairs come near the
   threshold. Those are compared on their full sets, unless links found before already
   connect them. Large clusters are split into blocks that meet pairwise.
4. What the links connect is a group; its smallest id stays.

Null and empty texts are linked with nothing. Rows that share an id are one document, so
they stay or go together; rows without an id are left alone. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm.components import components
from lampyris.llm.words import Texts, mixed, slices
from lampyris.session import ensure_checkpoint_dir

WORDS = 5
PERCENT = 80
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 2
# Pairs whose estimate lies this far below the threshold, six times its standard error, aren't compared.
MARGIN = 0.2
# Shingles of a cluster's block; two blocks are in memory at once.
BLOCK_SHINGLES = 750_000

_FACTORS = np.random.default_rng(7).integers(0, 2**32, (REGISTERS, 2), dtype=np.uint64).astype(np.uint32)
_FACTORS[:, 0] |= 1


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted by text and hash: numbers of the texts, and hashes."""
    words = texts.word_hashes()
    at, keys = texts.windows(WORDS, words)
    owner = texts.text_of_word[at]
    few = np.flatnonzero((texts.n_words > 0) & (texts.n_words < WORDS))
    if len(few):
        whole = np.zeros(len(few), np.uint64)
        for i in range(WORDS - 1):
            there = texts.n_words[few] > i
            whole[there] = mixed(whole[there] + words[texts.first[few[there]] + i] + np.uint64(1))
        owner, keys = np.concatenate([owner, few]), np.concatenate([keys, whole])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], keys[new]


def sketches(owner: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """The registers of each text's set; a text without shingles has zeros."""
    least = np.full((REGISTERS, size), 2**32 - 1, np.uint32)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        high, filled = (keys >> np.uint64(32)).astype(np.uint32), owner[starts]
        for i, (factor, addend) in enumerate(_FACTORS):
            least[i, filled] = np.minimum.reduceat(high * factor + addend, starts)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    registers = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)
    registers[np.bincount(owner, minlength=size) == 0] = 0
    return registers


def likeliest_overlap(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers of two sets most likely compare as they do.

    ``above`` and ``below`` count the registers in which the first set has the higher or lower value.
    """

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    share = n_a / (n_a + n_b)
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    tried = np.linspace(0, 1, 65)[:, None] * most
    higher, lower = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    same = np.clip(1 - higher - lower, 1e-12, 1)
    likelihood = above * np.log(higher) + below * np.log(lower) + (REGISTERS - above - below) * np.log(same)
    return tried[likelihood.argmax(axis=0), np.arange(len(n_a))]


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, content (equal for equal sets) and registers of documents (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"), lower=True)
                owner, keys = shingles(texts)
                first = np.searchsorted(owner, np.arange(len(texts) + 1))
                sums = [np.concatenate([[0], np.cumsum(k, dtype=np.uint64)]).astype(np.uint64) for k in (keys, mixed(keys ^ np.uint64(5)))]
                content = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array([row.tobytes() for row in content], pa.binary()),
                        pa.array([row.tobytes() for row in sketches(owner, keys, len(texts))], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "content", "registers"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, content binary, registers binary")


def clusters(classes: DataFrame) -> DataFrame:
    """What agreeing bands connect: node, component. ``classes`` has doc_id and registers."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    keyed = classes.select("doc_id", "registers", band.alias("band"))
    part = F.expr(f"substring(registers, band * {2 * ROWS} + 1, {2 * ROWS})")
    keyed = keyed.select("doc_id", F.xxhash64("band", part).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return components(keyed.join(shared, "key").select(F.col("doc_id").alias("a"), "b"))


def _links(ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among some documents that connect all that is connected; owner numbers them from 0."""
    first = np.searchsorted(owner, np.arange(len(ids) + 1))
    sizes = np.diff(first)
    distinct, local = np.unique(keys, return_inverse=True)
    marks = np.zeros(len(distinct), bool)
    group, links = np.arange(len(ids)), []
    least = percent / 100 - MARGIN
    for i in range(1, len(ids)):
        near = np.flatnonzero((registers[:i] == registers[i]).sum(axis=1) >= (least - 0.1) * REGISTERS)
        if not len(near):
            continue
        above, below = (registers[i] > registers[near]).sum(axis=1), (registers[i] < registers[near]).sum(axis=1)
        overlap = likeliest_overlap(np.full(len(near), sizes[i], float), sizes[near].astype(float), above, below)
        near = near[np.argsort(-overlap, kind="stable")][: (overlap >= least).sum()]
        marks[local[first[i] : first[i + 1]]] = True
        for tried in (near[:1], near[1:]):  # the likeliest first, since one link may settle all others
            for j in tried[group[tried] != group[i]]:
                both = int(marks[local[first[j] : first[j + 1]]].sum())
                if group[j] != group[i] and 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
        marks[local[first[i] : first[i + 1]]] = False
    return links


def link(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one cluster: a, b. ``members`` has doc_id, cluster and n_shingles."""
    volume = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(volume, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # A cluster of one block is compared with itself, of several, each with each other.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    placed = placed.select("doc_id", "cluster", "block", F.explode(others).alias("other"))
    pair = ["cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(placed.select("doc_id", *pair), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "low", "high"]):
            texts = Texts(table.column("text"), lower=True)
            owner, keys = shingles(texts)
            registers, ids = sketches(owner, keys, len(texts)), table.column("doc_id").to_numpy()
            at = group_starts(table, ["cluster", "low", "high"])
            edges = np.searchsorted(owner, at)
            found = []
            for a, b, x, y in zip(at, at[1:], edges, edges[1:]):
                found += _links(ids[a:b], owner[x:y] - a, keys[x:y], registers[a:b], percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    groups = ["cluster", "low", "high"]
    return rows.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(run, "a long, b long")


def group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each run of equal keys starts, and the end of the last."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = batch.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), batch.num_rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches that never part the rows of a key, of a few megabytes where the keys allow it."""
    held: list[pa.RecordBatch] = []

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        for part in slices(batch, "text"):
            last = group_starts(part, keys)[-2]
            goes_on = held and all(held[-1].column(k)[-1].as_py() == part.column(k)[0].as_py() for k in keys)
            if goes_on and last == 0:
                held.append(part)
                continue
            if held:
                yield joined([*held, part.slice(0, last)] if goes_on else held)
            held = [part.slice(last) if goes_on else part]
    if held:
        yield joined(held)


def groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each document's set size and group: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets overlap in ``percent`` of their union or more; a
    component is what links connect, named by its smallest id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = sign(docs).checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("content", "n_shingles").agg(F.min(F.struct("doc_id", "registers")).alias("first"))
    copies = filled.join(first.select("content", "n_shingles", F.col("first.doc_id").alias("b")), ["content", "n_shingles"])
    classes = first.select("first.*", "n_shingles")

    members = clusters(classes).join(classes.drop("registers"), F.col("node") == F.col("doc_id"))
    near = link(docs, members.select("doc_id", F.col("component").alias("cluster"), "n_shingles"), percent)
    equal = copies.select(F.col("doc_id").alias("a"), "b").where("a <> b")
    found = components(near.unionByName(equal))
    return (
        signed.join(found, F.col("doc_id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def deduplicate(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without those that aren't the first of their group."""
    others = groups(docs.select("doc_id", "text"), percent).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents that share 85 percent of their shingles or more."""
    return groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
