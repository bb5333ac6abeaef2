"""Quality rules: counts of words, symbols and repeats, and n-gram perplexity within bands.

Spark counts the 4-grams of bytes over all documents; a modified Kneser-Ney model is
made of them and kept as sorted arrays of packed n-grams. A document's perplexity under
that model must lie within the band of its language, which the language's own documents
set: far above it is gibberish or markup, far below it is monotonous text.

Every byte stands for itself, so the model tells all characters apart and grows with what the
corpus holds. A 4-gram counts once for each text that has it, less one, so that no text vouches for its
own nonsense. One that a single text has still tells the others which shorter n-grams there are. Both the surprise of a byte and that of a word must lie within the band: marks
strewn between words are cheap by the byte, and tables of single words are cheap by the word.

Null and empty texts have no words and fail the base rules. A null language is a language
of its own. Repeated rows are judged alike, each on its own, but a text counts once in the
model and once in its language's band, however many copies it has. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm.words import Texts, slices, with_text_columns
from lampyris.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
ORDER = 4
BITS = 8
# The accepted band reaches this many interquartile ranges to either side of the language's
# median, and this many nats at least. A short text's perplexity varies more than a long
# one's, by the square root of its length, and so the range is taken and applied.
BAND_RANGES = 3.0
BAND_LEAST = 0.04

RATED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, log_perplexity double, log_perplexity_by_word double"
)
MEASURES = ("log_perplexity", "log_perplexity_by_word")


_SYMBOL_CHARS = np.zeros(256, bool)
_SYMBOL_CHARS[list(b"#*$%&|<>")] = True


def packed_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The packed 4-gram that ends at each byte, and whether it lies within one text."""
    codes = texts.data.astype(np.uint32)
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << np.uint32(BITS * back)
    whole = np.ones(len(codes), bool)
    for back in range(ORDER - 1):
        edge = texts.bounds[:-1] + back
        whole[edge[edge < len(codes)]] = False
    return grams, whole


def count_grams(docs: DataFrame) -> DataFrame:
    """In how many texts besides one's own each packed 4-gram occurs, and the hash of a text that has it: gram, n, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, holders = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                found, whole = packed_grams(texts)
                owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(texts.bounds))
                once = np.unique((owner << np.uint64(32) | found)[whole])
                new, first, n = np.unique(once.astype(np.uint32), return_index=True, return_counts=True)
                having = texts.hashes(texts.bounds[:-1], texts.bounds[1:]).view(np.int64)[once[first] >> np.uint64(32)]
                grams, first, where = np.unique(np.concatenate([grams, new]), return_index=True, return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, n]), len(grams)).astype(np.int64)
                holders = np.concatenate([holders, having])[first]
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts), pa.array(holders)], ["gram", "n", "text"])

    found = docs.select("text").mapInArrow(run, "gram long, n long, text long")
    return found.groupBy("gram").agg((F.sum("n") - 1).alias("n"), F.min("text").alias("text"))


def shortened(keys: np.ndarray, counts: np.ndarray, holders: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams without their first symbol, how many symbols texts besides one's own have before each, and a text.

    A count of 0 stands for an n-gram that only the text in ``holders`` has.
    """
    shorter, first, where = np.unique(keys & np.uint32(mask), return_index=True, return_inverse=True)
    seen = np.bincount(where, counts > 0, len(shorter)).astype(np.int64)
    single = np.flatnonzero(counts == 0)
    single = single[np.lexsort((holders[single], where[single]))]
    at, text = where[single], holders[single]
    new = np.ones(len(single), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    texts = np.bincount(at[new], minlength=len(shorter))
    return shorter, seen + np.maximum(texts - 1, 0), holders[first]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (int((counts == i).sum()) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    d = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def _looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, default: float) -> np.ndarray:
    """The value of each wanted key among sorted keys, or the default."""
    if not len(keys):
        return np.full(len(wanted), default, np.float64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class KneserNey:
    """For each order, the sorted packed n-grams with their discounted probabilities, and the
    sorted contexts with the weight left to the next lower order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, holders: np.ndarray):
        self.orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        by_key = np.argsort(grams)
        every, all_counts, holders = grams[by_key].astype(np.uint32), counts[by_key], holders[by_key]
        for order in range(ORDER, 0, -1):
            keys, counts = every[all_counts > 0], all_counts[all_counts > 0]
            off = _discounts(counts)[np.minimum(counts, 3)]
            contexts, where = np.unique(keys >> np.uint32(BITS), return_inverse=True)
            total = np.bincount(where, counts, len(contexts))
            left = np.bincount(where, off, len(contexts)) / total
            self.orders.append((keys, ((counts - off) / total[where]).astype(np.float32), contexts, left.astype(np.float32)))
            # Below the highest order, an n-gram counts once for each symbol seen before it.
            every, all_counts, holders = shortened(every, all_counts, holders, 2 ** (BITS * (order - 1)) - 1)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """The smoothed log probability of the last byte of each packed 4-gram."""
        distinct, where = np.unique(grams, return_inverse=True)
        likely = np.full(len(distinct), 2.0**-BITS)
        for order, (keys, own, contexts, left) in enumerate(reversed(self.orders), 1):
            mine = distinct & np.uint32(2 ** (BITS * order) - 1)
            likely = _looked_up(mine, keys, own, 0) + _looked_up(mine >> np.uint32(BITS), contexts, left, 1) * likely
        return np.log(likely)[where]


def fit(docs: DataFrame) -> KneserNey:
    """The model of all distinct texts."""
    distinct = docs.select("text", F.xxhash64("text").alias("copy")).dropDuplicates(["copy"])
    counted = count_grams(distinct).toArrow()
    return KneserNey(counted["gram"].to_numpy(), counted["n"].to_numpy(), counted["text"].to_numpy())


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    _, where, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[where] > 1


def _rates(column: pa.Array, model: KneserNey) -> list:
    texts = Texts(column)
    n, words, owner = texts.n_words, texts.word_hashes(), texts.text_of_word
    data, size = texts.data, len(texts)
    salt = np.arange(size, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    at, keys = texts.windows(3, words)
    at = at[_repeats(keys ^ salt[owner[at]])]
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[at + i] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends -= (data[ends - 1] == 10) if len(ends) else 0
    worded = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    line_owner = np.searchsorted(texts.bounds, starts[worded], side="right") - 1
    lines = texts.hashes(starts[worded], ends[worded]) ^ salt[line_owner]
    _, firsts = np.unique(lines, return_index=True)
    dup_lines = np.bincount(line_owner, minlength=size) - np.bincount(line_owner[firsts], minlength=size)

    n_repeat = np.bincount(owner[repeated], minlength=size)
    grams, whole = packed_grams(texts)
    logs = np.where(whole, model.log_probabilities(grams), 0)
    sums = np.concatenate([[0], np.cumsum(logs, dtype=np.float64)])
    surprise, scored = sums[texts.bounds[:-1]] - sums[texts.bounds[1:]], texts.count(whole)
    return [
        n.astype(np.int64),
        texts.count(texts.solid & ((data & 0xC0) != 0x80)),
        texts.count(_SYMBOL_CHARS[data]),
        dup_lines.astype(np.int64),
        n_repeat.astype(np.int64),
        (n < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n),
        *[pa.array(surprise / np.maximum(by, 1), mask=by == 0) for by in (scored, n)],
    ]


def rate(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Add the columns ``RATED`` to documents with a text."""
    return with_text_columns(docs, RATED, lambda part: _rates(part.column("text"), model))


def bands(rated: DataFrame, measure: str) -> DataFrame:
    """Per language, the median of a measure over its distinct texts and the range about it:
    _lang, _middle, _range. Rows with equal ``copy`` have the same text."""
    passed = rated.where(~F.col("base_failed")).dropDuplicates(["lang", "copy"])
    passed = passed.select(F.col("lang").alias("_lang"), "word_chars", measure)
    middles = passed.groupBy("_lang").agg(F.percentile_approx(measure, 0.5, 10000).alias("_middle"))
    away = (F.col(measure) - F.col("_middle")) * F.sqrt("word_chars")
    same = F.col("_lang").eqNullSafe(F.col("_of"))
    spread = (
        passed.join(middles.withColumnRenamed("_lang", "_of"), same)
        .groupBy("_lang", "_middle")
        .agg(F.percentile_approx(away, F.array(F.lit(0.25), F.lit(0.75)), F.lit(10000)).alias("_q"))
    )
    return spread.select("_lang", "_middle", (F.col("_q")[1] - F.col("_q")[0]).alias("_range"))


def judge(docs: DataFrame) -> DataFrame:
    """Rate documents (text, lang) and add ``kept``: past the base rules and within the bands."""
    ensure_checkpoint_dir(docs.sparkSession)
    model = fit(docs)
    rated = rate(docs.select("text", "lang"), model)
    rated = rated.select("lang", F.xxhash64("text").alias("copy"), "base_failed", "word_chars", *MEASURES).checkpoint()
    judged = rate(docs, model).withColumn("kept", ~F.col("base_failed"))
    for measure in MEASURES:
        width = F.greatest(F.lit(BAND_LEAST), BAND_RANGES * F.col("_range") / F.sqrt("word_chars"))
        inside = F.abs(F.col(measure) - F.col("_middle")) <= width
        judged = (
            judged.join(F.broadcast(bands(rated, measure)), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("kept", F.col("kept") & F.coalesce(inside, F.lit(False)))
            .drop("_lang", "_middle", "_range")
        )
    return judged


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, perplexity and verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "log_perplexity",
    )
