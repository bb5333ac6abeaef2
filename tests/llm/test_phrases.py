"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lampyris.llm import phrases
from tests.llm.samples import documents, odd_texts


def counted(rows, least, top):
    """The expected result for (text, lang) rows."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, c in counts.items():
        common = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in common.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        scored = []
        for p, a in common.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("small", [4, phrases.SMALL])  # with 4, the quicksort parts everything itself
@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_plain_counts(spark, monkeypatch, small, top):
    pick = random.Random(3)
    # Made-up texts: few words, one pair that follows itself very often, and words named like languages.
    texts = odd_texts() + ["of the " * 3000, "De en, DE EN. de; en"] * 3
    texts += [" ".join(pick.choices(["of", "the", "De", "en", "été", "x,", "y.\n", "Z\t"], k=200)) for _ in range(40)]
    docs = documents(spark, texts)
    monkeypatch.setattr(phrases, "SMALL", small)
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 5000)
    found = phrases.collocations(docs, top=top)
    assert sorted(map(tuple, found.collect())) == counted([(r.text, r.lang) for r in docs.collect()], phrases.LEAST, top)


@pytest.mark.parametrize("small", [4, 50, phrases.SMALL])
def test_parted_suffixes_have_the_counts_of_sorted_ones(monkeypatch, small):
    pick = np.random.default_rng(5)
    first, second, third = pick.zipf(1.5, (3, 3000)) % 9 + 1
    third[pick.random(3000) < 0.2] = 0  # the piece of text ends after two words
    n = pick.integers(1, 4, 3000)
    expected = Counter()
    for a, b, c, times in zip(first.tolist(), second.tolist(), third.tolist(), n.tolist()):
        expected[a, b, 0] += times
        if c:
            expected[a, b, c] += times
    monkeypatch.setattr(phrases, "SMALL", small)
    found, sizes = phrases.counted([first, second, third], n, 10)
    got = dict(zip(zip(*(c.tolist() for c in found)), sizes.tolist()))
    assert len(got) == len(sizes)
    assert {p: a for p, a in got.items() if a >= 10} == {p: a for p, a in expected.items() if a >= 10}


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(documents(spark, ["a b"]).limit(0)).collect() == []
