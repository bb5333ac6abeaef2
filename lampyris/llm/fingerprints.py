"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius.

A term is a word with the word after it. Each occurrence of a term votes on every bit of
the fingerprint with the bits of its hash, so that a term weighs as often as it occurs; a
bit is set if most of the votes are for it. Texts that share terms share most bits.

To find near fingerprints, the 64 bits are cut into ``BLOCKS`` blocks. Two fingerprints that
differ in at most ``RADIUS`` bits agree on BLOCKS - RADIUS whole blocks at least. For each
choice of so many blocks there is a table keyed by them: an equi-join on the keys of all
tables meets every near pair.

Null and empty texts share one fingerprint. Repeated rows keep their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
RADIUS = 3
BLOCKS = 6
_SPACES = r"[\x20\x09-\x0D]+"


def fingerprints(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of each row of ``texts`` (the keys, text) with its ``fingerprint``, a long."""
    words = F.split(F.coalesce("text", F.lit("")), _SPACES)
    terms = F.zip_with(words, F.slice(words, 2, 2**30), lambda word, after: F.xxhash64(word, after))
    same = F.xxhash64("text").alias("_text")  # rows that share their keys stay apart
    votes = texts.select(*keys, same, F.posexplode(terms).alias("_at", "_hash"))
    # Bits i and i + 32 are counted in the lower and upper half of one sum.
    pair = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(0x100000001))).alias(f"_{i}") for i in range(32)]
    counted = votes.groupBy(*keys, "_text").agg(
        F.count("*").alias("_n"), F.count(F.when(F.col("_at") == 0, 1)).alias("_rows"), *pair
    )

    def most(count: Column, bit: int) -> Column:
        return F.when(2 * count > F.col("_n"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0))

    low = [most(F.col(f"_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i) for i in range(32)]
    high = [most(F.shiftrightunsigned(f"_{i}", 32), i + 32) for i in range(32)]
    bits = reduce(Column.bitwiseOR, low + high)
    return counted.select(*keys, bits.alias("fingerprint"), F.explode(F.sequence(F.lit(1), "_rows"))).drop("col")


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def _tables() -> list[int]:
    """For each choice of blocks, the mask of their bits."""
    cuts = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - RADIUS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def within_radius(queries: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct fingerprint of ``queries``, those of ``known`` within the radius: fingerprint, near.

    Each pair comes once, from the first table whose blocks it agrees on.
    """
    masks = F.array(*[F.lit(m) for m in _tables()])

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(F.col("fingerprint").alias(name)).distinct()
        return rows.select(name, F.posexplode(masks).alias("table", "mask")).select(
            name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key")
        )

    differing = F.col("fingerprint").bitwiseXOR(F.col("near"))
    first = F.array_position(F.transform(masks, lambda m: differing.bitwiseAND(m)), F.lit(0).cast("long")) - 1
    a, b = keyed(queries, "fingerprint").alias("a"), keyed(known, "near").alias("b")
    agree = (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, agree & (F.bit_count(differing) <= RADIUS) & (first == F.col("a.table"))).select("fingerprint", "near")
