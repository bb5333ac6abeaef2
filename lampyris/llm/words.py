"""Words of many texts at once, as numpy arrays over an Arrow column's own bytes.

A word is a run of characters other than space and the ASCII controls 9 to 13. Nothing is
decoded: words are byte ranges, and each has a 64-bit hash made from prefix sums, so the
cost per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text worked on at once; the arrays below need some 40 bytes for each.
SLICE_BYTES = 1_000_000

_random = np.random.default_rng(20150601)
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = made[0], made[1]
    return _powers


class Texts:
    """The bytes of a column of texts, where each text and word lies, and their hashes.

    Each byte is first replaced by its entry in ``table``, where one is given.
    """

    def __init__(self, column: pa.Array, lower: bool = False, table: np.ndarray | None = None):
        column = column.fill_null("").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        table = LOWER if lower else table
        self.data = raw if table is None else table[raw]
        self.bounds = bounds - bounds[0]
        solid = ~_SPACE[self.data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(raw))]  # words end where texts meet
        opens[edges] = solid[edges]
        closes[edges - 1] = solid[edges - 1]
        self.solid = solid
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes wherever they lie."""
        up, down = _powers_to(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def windows(self, size: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window of ``size`` words inside one text: the index of its first word, and its hash."""
        n = len(words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total *= _BASE
            total += words[i : i + n]
        last = np.repeat(self.first[1:], self.n_words)[:n]  # where the text of each word ends
        at = np.flatnonzero(np.arange(n) + size <= last)
        return at, mixed(total[at])


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` bytes of text; a longer text is a part of its own."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_text_columns(
    df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list], text: str = "text"
) -> DataFrame:
    """Add columns that ``compute`` derives from each part of the rows.

    ``added`` is a DDL list of the new columns; ``compute`` gets a record batch and returns
    their values in that order. Columns of ``df`` with the same names are replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    positions = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                values = [v if isinstance(v, pa.Array) else pa.array(v) for v in compute(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in positions] + values, [f.name for f in [*kept, *new]]
                )

    return df.mapInArrow(run, StructType([*kept, *new]))
