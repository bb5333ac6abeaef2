"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is as toxic as its sentences make it: with sentence probabilities p, its score
is the noisy-or 1 - (1 - p1)(1 - p2)... Training sees only document labels; the gradient
reaches the sentences that explain them. The same scores then point at the offending
sentences.

A sentence ends at ``.``, ``!``, ``?`` or a line break. Its features are its lower-cased words,
without punctuation at their ends, and their first four bytes, hashed into ``2**FEATURE_BITS``
weights.

The model is fitted on at most ``MAX_PER_CLASS`` labelled documents of either class, drawn by
a hash of their ids. Null and empty texts have no sentence and score 0. Documents with
several labels count as toxic if any says so; null labels are left out. Without training
documents of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm.words import Texts, slices, with_text_columns

MAX_PER_CLASS = 4_000
FEATURE_BITS = 18
PREFIX_BYTES = 4
STEPS = 80
RATE = 0.2
PENALTY = 1e-3
# Keeps features of few documents from moving as fast as those of many.
DAMPING = 1e-2
# A feature must occur in so many training documents to get a weight.
LEAST_SUPPORT = 3
# The feature that never has a weight.
UNSEEN = 0
SCORED = "score double, offending array<struct<start: int, end: int, score: double>>"

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()[]{}*#$%&|<>-_/")] = True
_END = np.zeros(256, bool)
_END[list(b".!?")] = True


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Two feature numbers of each word, and the number of each word's sentence."""
    starts, ends = texts.starts.copy(), texts.ends.copy()
    for _ in range(3):
        starts += (ends - starts > 1) & _PUNCTUATION[texts.data[starts]]
        ends -= (ends - starts > 1) & _PUNCTUATION[texts.data[ends - 1]]
    whole = texts.hashes(starts, ends)
    prefix = texts.hashes(starts, np.minimum(ends, starts + PREFIX_BYTES)) ^ np.uint64(1)
    shift = np.uint64(64 - FEATURE_BITS)
    found = np.stack([whole >> shift, prefix * np.uint64(0x9E3779B97F4A7C15) >> shift], axis=1).astype(np.int32)

    # A word opens a sentence if it is its text's first, or an end mark or line break lies before it.
    lines = np.concatenate([[0], np.cumsum(texts.data == 10)])
    opens = np.ones(len(starts), bool)
    opens[1:] = _END[texts.data[texts.ends[:-1] - 1]] | (lines[texts.starts[1:]] > lines[texts.ends[:-1]])
    opens[texts.first[:-1][texts.n_words > 0]] = True
    sentence = np.cumsum(opens) - 1
    again = np.append(False, (found[1:] == found[:-1]).all(axis=1) & ~opens[1:])[: len(found)]
    found[again] = UNSEEN  # a word said over and over counts once
    return found, sentence


class Model:
    """Weights of the features and a bias, for the log-odds of a sentence."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentence_odds(self, found: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        n = int(sentence[-1]) + 1 if len(sentence) else 0
        return np.bincount(sentence, self.weights[found].sum(axis=1), n) + self.bias


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit(found: np.ndarray, sentence: np.ndarray, doc_of_sentence: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit by Adam on the likelihood of the document labels, with a penalty on large weights."""
    # Sentence s is harmless with probability exp(-softplus(z)); a document is, if all of them are.
    pairs = np.unique(doc_of_sentence[sentence].astype(np.int64)[:, None] << FEATURE_BITS | found)
    usable = np.bincount(pairs & (2**FEATURE_BITS - 1), minlength=2**FEATURE_BITS) >= LEAST_SUPPORT
    usable[UNSEEN] = False
    weights, bias = np.zeros(2**FEATURE_BITS), -4.0
    moments = np.zeros((2, len(weights) + 1))
    n_sentences, size = len(doc_of_sentence), len(toxic)
    share = size / 2 / np.bincount(toxic, minlength=2)  # both classes weigh the same
    flat, repeated = found.ravel(), np.repeat(sentence, found.shape[1])
    for step in range(1, STEPS + 1):
        z = np.bincount(repeated, weights[flat], n_sentences) + bias
        harmless = np.bincount(doc_of_sentence, _softplus(z), size)  # minus its logarithm
        slope = np.where(toxic, -share[1] / np.expm1(np.clip(harmless, 1e-6, 50)), share[0])
        by_sentence = slope[doc_of_sentence] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(flat, by_sentence[repeated], len(weights)), by_sentence.sum()) / size
        gradient[:-1] = np.where(usable, gradient[:-1] + PENALTY * weights, 0)
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        move = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + DAMPING)
        weights -= move[:-1]
        bias -= move[-1]
    return Model(weights.astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of documents (doc_id, text) with labels (doc_id, toxic)."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(is_class).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_PER_CLASS) for is_class in ("toxic = 1", "toxic <> 1")]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))  # 2 * MAX_PER_CLASS rows at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"), lower=True)
                found, sentence = features(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("toxic"),
                        pa.array([found[a:b].tobytes() for a, b in zip(texts.first, texts.first[1:])]),
                        pa.array([sentence[a:b].astype(np.int32).tobytes() for a, b in zip(texts.first, texts.first[1:])]),
                    ],
                    ["toxic", "found", "sentence"],
                )

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", F.col("toxic").cast("int"))
    table = rows.mapInArrow(run, "toxic int, found binary, sentence binary").toArrow()
    toxic = table["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return Model(np.zeros(2**FEATURE_BITS, np.float32), -np.inf)
    found = [np.frombuffer(x.as_py(), np.int32).reshape(-1, 2) for x in table["found"]]
    owner = np.repeat(np.arange(len(toxic)), [len(x) for x in found])
    numbers = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in table["sentence"]])
    opens = np.append(True, (np.diff(numbers) != 0) | (np.diff(owner) != 0))[: len(owner)]
    return fit(np.concatenate(found), np.cumsum(opens) - 1, owner[opens], toxic)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add the columns ``SCORED``: the document's score, and its sentences that are likelier
    toxic than not, as ranges of characters."""

    def compute(part: pa.RecordBatch) -> list:
        texts = Texts(part.column("text"), lower=True)
        found, sentence = features(texts)
        odds = model.sentence_odds(found, sentence)
        firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
        owner = texts.text_of_word[firsts]
        scores = -np.expm1(-np.bincount(owner, _softplus(odds), len(texts)))
        characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        lasts = np.append(firsts[1:], len(sentence)) - 1
        offending: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(odds > 0):
            base = characters[texts.bounds[owner[i]]]
            start, end = characters[texts.starts[firsts[i]]] - base, characters[texts.ends[lasts[i]]] - base
            offending[owner[i]].append({"start": int(start), "end": int(end), "score": float(1 / (1 + np.exp(-odds[i])))})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return [np.clip(scores, 0, 1), pa.array(offending, kind)]

    return with_text_columns(docs, SCORED, compute)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return score(docs, train(docs, labels)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
