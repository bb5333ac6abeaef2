"""Personal data and secrets: exact patterns, and candidates judged by boosted trees.

Four kinds have exact rules (``exact_spans``): e-mail addresses, IP addresses, payment card
numbers and phone numbers. Beyond them, generators propose whatever might be personal: long
runs of characters, and what follows an equals sign in them; short values after a credential's
name; digits in groups, such as phone, identity and account numbers; and addresses that are
spelt out. Candidates may overlap. Boosted trees judge a candidate by its format and the
characters around it. They learn from all distinct candidates of the corpus, those that a rule
recognises against the others, and from made-up ones of the kinds that a corpus may hardly have
(``examples``). A third of them is set apart and calibrates the least probability at which
``PRECISION`` of the accepted candidates are right.

A format has a fixed number of levels in each of its parts, so Spark counts the candidates of
each format, and the trees learn from these counts as they would from the candidates.

What the trees accept is of the kind "secret". Null and empty texts have no spans. Repeated
rows are treated alike. Positions count characters.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm.words import slices, with_text_columns

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: int, end: int>>"
# What all of the corpus's candidates of a class weigh together at most; a made-up one weighs 1.
CLASS_WEIGHT = 6_000
PRECISION = 0.99
ROUNDS, DEPTH, RATE, BINS = 60, 4, 0.3, 64

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_RUN = re.compile(r"[^\s\"'<>(){}\[\],;|]{12,}")
_KNOWN_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
_NAMED = re.compile(r"(?:password|passwd|token|secret|api_?key)\s*[=:]\s*[\"']?$", re.IGNORECASE)
# The looks ahead only save time: most places are passed over by their first character.
_SHORT = re.compile(
    r"(?=[apst])(?:password|passwd|passphrase|pwd|pin|token|secret|api_?key)(?:\s{0,3}[=:]|\sis)\s{0,3}[\"']?([^\s\"'<>(){}\[\],;|]{4,11})(?![^\s\"'<>(){}\[\],;|])",
    re.IGNORECASE,
)
_GROUPS = re.compile(r"(?<!\w)\(?[0-9]+\)?(?:[ ./-]{1,2}[0-9]+)*")
_NUMBER = re.compile(r"[0-9() ./-]+")
_PERSONAL_NUMBER = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
_NUMBER_NAMED = re.compile(r"(?:phone|mobile|tel|fax|call|account|iban|ssn|passport|identity)(?: number| no)?[.:]*\s*$", re.IGNORECASE)
_DOT = r"(?:\s?[\[({]\s?dot\s?[\])}]\s?|\sdot\s|\s?\.)"
_SPELT_AT = re.compile(
    rf"(?=[\s\[({{@])(?:\s?[\[({{]\s?at\s?[\])}}]\s?|\sat\s|\s?@\s?)[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{1,63}}){{1,8}}", re.IGNORECASE
)
_SPELT = re.compile(r"[\[({]\s?(?:at|dot)\s?[\])}]|\sdot\s|\s@|@\s", re.IGNORECASE)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and dotted domain, leftmost first. Searched from each @ outwards, which
    gives the matches of one pattern without its quadratic time on long runs of letters."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of the four exact kinds, by kind and start. Matches of one kind don't overlap;
    one that fails its check is dropped and not tried again from a later start."""
    if not _ANY.search(text):
        return []
    found = [("email", a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Digits in groups with separators, and nine digits or more without. A run with spaces may
    be one number or several, so its parts are proposed too."""
    for m in _GROUPS.finditer(text):
        if len(m[0]) < 7 or text[m.end() : m.end() + 1].isalnum():
            continue
        parts = [m.span()]
        if " " in m[0]:
            parts += [(m.start() + p.start(), m.start() + p.end()) for p in re.finditer("[^ ]+", m[0])]
        for start, end in parts:
            digits = _NOT_DIGITS.sub("", text[start:end])
            if (7 if len(digits) < end - start else 9) <= len(digits) <= 34:
                yield start, end


def spelt_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses such as "name (at) example dot com", searched from the "at" outwards."""
    for m in _SPELT_AT.finditer(text):
        before = text[max(0, m.start() - 64) : m.start()]
        if local := len(before) - len(before.rstrip(_LOCAL)):
            yield m.start() - local, m.end()


def candidates(text: str) -> list[tuple[int, int]]:
    """Whatever may be a credential, a personal number or an address, each once."""
    found = []
    for m in _RUN.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".:!?"))
        found.append((start, end))
        if (cut := m[0].rfind("=", 0, -8)) >= 0:
            found.append((start + cut + 1, end))
    for m in _SHORT.finditer(text):
        found.append((m.start(1), m.start(1) + len(m[1].rstrip(".:!?"))))
    return list(dict.fromkeys([*found, *numbers(text), *spelt_addresses(text)]))


def describe(text: str, start: int, end: int) -> list[float]:
    """The format of a candidate and what stands beside it."""
    s = text[start:end]
    n = max(len(s), 1)
    groups = [g for g in _NOT_DIGITS.split(s) if g] or [""]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in s]
    return [
        n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        kinds.count("o") / n,
        len(set(s)) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        sum(c in "aeiouAEIOU" for c in s) / n,
        sum(c in "0123456789abcdef" for c in s) / n,
        float(text[start - 1 : start] in ("=", '"', "'", ":")),
        float(text[end : end + 1] in ('"', "'")),
        float("=" in s),
        float(not s.isascii()),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups),  # years
        float(bool(_SPELT.search(s))),
    ]


_LENGTHS = np.append(np.arange(3, 40), np.geomspace(40, 2000, 26))
_SHARES = np.append(np.arange(30) / 30, 0.999)  # none and all have levels of their own
_FLAG, _COUNTS, _YEARS = np.arange(1), np.arange(15), np.arange(3)
# Where the levels of each part of a format end, and the lowest bit of each in a packed format.
CUTS = [_LENGTHS, *[_SHARES] * 7, *[_FLAG] * 4, *[_COUNTS] * 3, _YEARS, _FLAG]
_WIDTHS = np.array([len(c).bit_length() for c in CUTS])
_SHIFTS = _WIDTHS[::-1].cumsum()[::-1] - _WIDTHS


def levels(formats: list[list[float]]) -> np.ndarray:
    """The level of each part of some formats."""
    x = np.array(formats, float).reshape(-1, len(CUTS))
    return np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(CUTS)], axis=1)


def packed(level: np.ndarray) -> np.ndarray:
    """All levels of a format in one number."""
    return (level << _SHIFTS).sum(axis=1)


def unpacked(formats: np.ndarray) -> np.ndarray:
    """The levels in packed formats."""
    return formats[:, None] >> _SHIFTS & (1 << _WIDTHS) - 1


def recognised(text: str, start: int, end: int) -> bool:
    """Whether a candidate has the form of a known key or personal number, or stands where one is named.

    A short value after a credential's name may be any word, so it needs more than letters."""
    s, before = text[start:end], text[max(0, start - 24) : start]
    if _NUMBER.fullmatch(s):
        return bool(_PERSONAL_NUMBER.fullmatch(s) or _NUMBER_NAMED.search(before) or _NAMED.search(before))
    if _SPELT.search(s):
        return bool(re.search(r"[\[({]\s?at\s?[\])}]|\sat\s.*\sdot\s", s, re.IGNORECASE))
    if end - start < 12 and s.isalpha():
        return False
    return bool(_KNOWN_KEY.fullmatch(s) or _NAMED.search(before) or end - start < 12)


def examples() -> list[tuple[str, bool]]:
    """Made-up personal numbers, short passwords and spelt-out addresses, and dates, years, amounts and
    words that look like them: the value, and whether it is personal."""
    pick = random.Random(11)
    personal = [
        "(###) ###-####", "###-###-####", "### ### ####", "#### ######", "###-####", "###-##-####", "#### #### ####", "## #### #### ####",
        "?????##", "???##?#", "????####", "????? at ?????? dot ???", "????.??? at ??????? dot ???", "???? (at) ????.???", "??? [at] ?????? [dot] ???",
    ]
    others = ["20##-0#-1#", "19##-11-2#", "2#.0#.19##", "1#/1#/20##", "19##-19##", "20##-20##", "## 000 000", "# ### ###", "### ### ###", "19## 20## 20##", "?????", "????????", "??????????"]
    kinds = {"#": "0123456789", "?": "aeioulnrst"}
    return [
        ("".join(pick.choice(kinds.get(c, c)) for c in form), known)
        for forms, known in ((personal, True), (others, False)) for form in forms * 100
    ]


class Trees:
    """Gradient-boosted trees of a fixed depth for a yes-or-no label, on levels of features.

    Each row of ``x`` counts as often as its weight says.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.threshold = np.inf
        odds = np.zeros(len(x))
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-odds))
            self.trees.append(self._grow(x, weight * (y - p), weight * p * (1 - p)))
            odds += self._leaf_values(x, self.trees[-1])

    @staticmethod
    def _grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split every node of each level where the loss falls most: features, bins and leaf values."""
        features, bins = np.zeros(2**DEPTH, int), np.full(2**DEPTH, BINS)
        node = np.ones(len(binned), int)
        for level in range(DEPTH):
            size = 2 ** (level + 1)
            best = np.full(size, 1e-9)
            for f in range(binned.shape[1]):
                cell = node * BINS + binned[:, f]
                g = np.bincount(cell, slope, size * BINS).reshape(size, BINS).cumsum(axis=1)
                h = np.bincount(cell, curve, size * BINS).reshape(size, BINS).cumsum(axis=1)
                g2, h2 = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + g2**2 / (h2 + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                # Halfway between two levels that occur, where all cuts are worth the same.
                at = (gain.argmax(axis=1) + BINS - 1 - gain[:, ::-1].argmax(axis=1)) // 2
                better = np.flatnonzero(gain[np.arange(size), at] > best)
                best[better], features[better], bins[better] = gain[better, at[better]], f, at[better]
            node = 2 * node + (binned[np.arange(len(binned)), features[node]] > bins[node])
        leaf = node - 2**DEPTH
        sums = np.bincount(leaf, slope, 2**DEPTH), np.bincount(leaf, curve, 2**DEPTH)
        return features, bins, RATE * sums[0] / (sums[1] + 1)

    @staticmethod
    def _leaf_values(binned: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        features, bins, values = tree
        node = np.ones(len(binned), int)
        for _ in range(DEPTH):
            node = 2 * node + (binned[np.arange(len(binned)), features[node]] > bins[node])
        return values[node - 2**DEPTH]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(self._leaf_values(x, t) for t in self.trees)))

    def calibrate(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Accept as many as are right often enough, down to halfway to the next probability, but at least a half."""
        p = self.probabilities(x)
        order = np.argsort(-p)
        right = np.cumsum((y * weight)[order]) / np.cumsum(weight[order])
        ends = np.append(np.diff(p[order]) != 0, True)  # equal probabilities are accepted together
        good = np.flatnonzero((right >= PRECISION) & ends)
        if len(good):
            self.threshold = max(np.append(p[order], 0)[good[-1] : good[-1] + 2].mean(), 0.5)


def distinct_candidates(docs: DataFrame) -> DataFrame:
    """Every distinct candidate of the texts: span (a hash of it), known, format (packed).

    A span counts once, however often it occurs; of its formats it has the least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = filter(None, part.column("text").to_pylist())
                found = [(t[a:b], recognised(t, a, b), describe(t, a, b)) for t in texts for a, b in candidates(t)]
                span, known, form = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span, pa.string()), pa.array(known, pa.bool_()), pa.array(packed(levels(form)), pa.int64())],
                    ["span", "known", "format"],
                )

    found = docs.select("text").mapInArrow(run, "span string, known boolean, format long")
    return found.groupBy(F.xxhash64("span").alias("span"), "known").agg(F.min("format").alias("format"))


def train(docs: DataFrame) -> Trees:
    """Fit and calibrate the trees on the candidates of all texts and on the made-up ones."""
    apart = (F.pmod("span", F.lit(3)) == 0).alias("apart")
    counted = distinct_candidates(docs).groupBy("format", "known", apart).count().orderBy("format", "known", "apart").toArrow()
    made = examples()
    x = np.concatenate([unpacked(counted["format"].to_numpy()), levels([describe(f" {m[0]} ", 1, len(m[0]) + 1) for m in made])])
    of_corpus, n = counted["known"].to_numpy().astype(bool), counted["count"].to_numpy().astype(float)
    for known in (True, False):
        n[of_corpus == known] *= min(1, CLASS_WEIGHT / max(n[of_corpus == known].sum(), 1))
    known, weight = np.append(of_corpus, [m[1] for m in made]), np.append(n, np.ones(len(made)))
    apart = np.append(counted["apart"].to_numpy().astype(bool), [zlib.crc32(m[0].encode()) % 3 == 0 for m in made])
    model = Trees(x[~apart], known[~apart], weight[~apart])
    model.calibrate(x[apart], known[apart], weight[apart])
    return model


def _merged(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order and without overlaps."""
    starts, ends = [], []
    for a, b in sorted((a, b) for _, a, b in spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def all_spans(texts: list[str | None], model: Trees | None) -> list[list[tuple[str, int, int]]]:
    """Exact spans and accepted candidates of each text. Of overlapping candidates the likeliest
    stays, but of numbers the longest; one that overlaps an exact span adds nothing."""
    found = [exact_spans(t or "") for t in texts]
    if model is None or not np.isfinite(model.threshold):
        return found
    proposed = [(i, a, b) for i, t in enumerate(texts) if t for a, b in candidates(t)]
    if not proposed:
        return found
    p = model.probabilities(levels([describe(texts[i], a, b) for i, a, b in proposed]))
    accepted = [(i, -x, a, b) for x, (i, a, b) in zip(p, proposed) if x >= model.threshold]
    numeric = [(i, 1, a - b, a, b) if _NUMBER.fullmatch(texts[i], a, b) else (i, 0, x, a, b) for i, x, a, b in accepted]
    taken = {i: _merged(found[i]) for i in {n[0] for n in numeric}}
    for i, _, _, a, b in sorted(numeric):
        starts, ends = taken[i]
        at = bisect_right(ends, a)  # the first taken stretch that ends after the span begins
        if at == len(starts) or b <= starts[at]:
            starts.insert(at, a)
            ends.insert(at, b)
            found[i].append(("secret", a, b))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def find(docs: DataFrame, model: Trees | None) -> DataFrame:
    """Add ``spans``: kind, start and end of everything found, by kind and start."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(part: pa.RecordBatch) -> list:
        spans = all_spans(part.column("text").to_pylist(), model)
        return [pa.array([[dict(kind=k, start=a, end=b) for k, a, b in s] for s in spans], kind)]

    return with_text_columns(docs, f"spans {SPANS}", compute)


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with a mark like [EMAIL] in the place of each span; overlapping spans share one."""
    if not spans:
        return text
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def redact(docs: DataFrame, model: Trees | None) -> DataFrame:
    """The documents, in the same columns, with everything found replaced by marks."""

    def compute(part: pa.RecordBatch) -> list:
        texts = part.column("text").to_pylist()
        return [pa.array([redacted(t, s) for t, s in zip(texts, all_spans(texts, model))], pa.string())]

    return with_text_columns(docs, "text string", compute).select(*docs.columns)


def pii_job(spark: SparkSession, folder: str) -> DataFrame:
    """Everything found in each document: counts, and the spans as kind:start:end."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find(docs, train(docs)).select("doc_id", "spans")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "secret")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
