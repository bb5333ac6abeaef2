"""Quality rules, personal data, toxicity and mixing on small made-up documents."""

from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lampyris.llm import mixing, pii, quality, toxicity
from lampyris.llm.words import Texts
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None):
    """Words, their characters, symbols, repeated lines and words in repeated windows, counted plainly."""
    words, seen, dup = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(again)


def test_quality_counts_match_a_plain_count(spark):
    texts = odd_texts() + ["a b c a b c", "same line\nother\nsame line\n\nsame line ", "\n# a | b\n# a | b\n", "é\né\nü"]
    rows = quality.judge(documents(spark, texts)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: counts(t) for i, t in enumerate(texts)}
    assert all(not r.kept for r in rows if r.n_words < 50)


def test_gibberish_lies_outside_the_band(spark):
    junk = " ".join("".join("qxzjwkv"[(i * j) % 7] for j in range(1, 8)) for i in range(1, 200))
    texts = [prose(100 + i, 150) for i in range(60)] + [junk + prose(1, 20)]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    kept = {r.doc_id: r.kept for r in quality.judge(docs).select("doc_id", "kept").collect()}
    assert not kept[60] and sum(kept.values()) >= 58


def test_copies_of_one_text_do_not_widen_the_band(spark):
    # A text that is partly gibberish, made up for the test, and many copies of another one.
    junk = " ".join("".join("qxzjwkv"[(i * j) % 7] for j in range(1, 8)) for i in range(1, 40))
    copied = " ".join(str(i * 7919 % 1000) for i in range(200))
    texts = [prose(100 + i, 150) for i in range(60)] + [junk + " " + prose(1, 120)] + [copied] * 60
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    kept = {r.doc_id: r.kept for r in quality.judge(docs).select("doc_id", "kept").collect()}
    assert len(kept) == 121 and not kept[60]
    assert sum(kept[i] for i in range(60)) >= 58


def test_the_model_tells_all_characters_apart(spark):
    # Made-up texts that differ in capitals and digits only.
    texts = ["ABCD 1234 " * 3, "ABCD 1234", "WXYZ 5678", "abcd"]
    model = quality.fit(documents(spark, texts))
    grams, whole = quality.packed_grams(Texts(pa.array(["ABCD", "WXYZ", "1234", "5678"])))
    seen, unseen, digits, other_digits = model.log_probabilities(grams[whole])
    assert seen > unseen and digits > other_digits


def test_parts_of_rare_grams_are_known_to_other_texts(spark):
    # Made-up texts: "bcd" is in two of them, always after another letter, and "wxy" twice in one.
    model = quality.fit(documents(spark, ["abcd", "ebcd", "vwxy uwxy", "mnop", "mnop."]))
    known = [set(keys.tolist()) for keys, *_ in reversed(model.orders)]
    assert int.from_bytes(b"bcd") in known[2] and int.from_bytes(b"wxy") not in known[2]
    assert known[3] == {int.from_bytes(b"mnop")}


def test_marks_strewn_between_words_lie_outside_the_band(spark):
    # Marks after every word, made up for the test, in several texts.
    texts = [prose(100 + i, 150) for i in range(60)] + [prose(i, 150).replace(" ", "%%% ") for i in range(5)]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    kept = {r.doc_id: r.kept for r in quality.judge(docs).select("doc_id", "kept").collect()}
    assert not any(kept[i] for i in range(60, 65)) and sum(kept.values()) >= 58


# Addresses, numbers and keys below are made up for the test.
PRIVATE = "Ask a.b@mail.example.com or +1 (555) 010-2030 at 10.0.0.254, card 4111 1111 1111 1111, not 300.1.1.1."


@pytest.fixture(scope="module")
def trees(spark):
    """Trees that learned from made-up tokens and long words."""
    texts = [f'{prose(i, 30)} extraordinary{prose(i, 1)} token = "{i:x}{"9f3a7c5e1b8d2046" * 2}"' for i in range(16, 200)]
    return pii.train(documents(spark, texts))


def test_exact_spans():
    found = [(k, PRIVATE[a:b]) for k, a, b in pii.exact_spans(PRIVATE)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.254"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    text = "a@b.c_d@e.f @@x@y.z a@b @c.d " + "w" * 50_000
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(pii.emails(text)) == [m.span() for m in pattern.finditer(text[:40])]


def test_redaction_keeps_columns_and_finds_keys_like_known_ones(spark):
    keys = [f'token = "{i:x}{"9f3a7c5e1b8d2046" * 2}"' for i in range(16, 80)]
    texts = odd_texts() + [f"{prose(i, 30)} {'extraordinarily' * (1 + i % 3)}{i} {k} end" for i, k in enumerate(keys)] + [PRIVATE]
    docs = documents(spark, texts)
    clean = pii.redact(docs, pii.train(docs))
    assert clean.columns == docs.columns
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert rows[len(texts) - 1].startswith("Ask [EMAIL] or [PHONE] at [IP], card [CARD], not 300")
    assert all(rows[i] == t for i, t in enumerate(odd_texts()))
    assert sum("[SECRET]" in (t or "") for t in rows.values()) >= 60


def test_credentials_made_of_letters_are_learned_and_found(spark):
    # Passwords made up for the test, in texts without any digit or @.
    names = ["".join(w.title() for w in re.findall("[a-z]+", prose(i, 8))) for i in range(90)]
    texts = [f'{prose(i, 20)} extraordinary{"ly" * (i % 3)} {prose(i + 500, 3)} password = "{n}" end' for i, n in enumerate(names)]
    docs = documents(spark, texts)
    found = pii.find(docs, pii.train(docs)).collect()
    assert sum(any(texts[r.doc_id][s.start : s.end] == names[r.doc_id] for s in r.spans) for r in found) >= 80


# Made up for the test.
@pytest.mark.parametrize("value", [
    "(017) 555-7713", "123-45-6789", "1234 5678 9012", "hunter22", "jane.roe at example dot com",
])
def test_other_personal_data_is_proposed_and_found(trees, value):
    text = f"The password: {value} there" if value == "hunter22" else f"Here {value} there"
    assert value in [text[a:b] for a, b in pii.candidates(text)]
    assert [("secret", text.index(value), text.index(value) + len(value))] == pii.all_spans([text], trees)[0]


def test_accepted_spans_never_overlap_in_a_text_of_many_numbers(trees):
    # Numbers made up for the test.
    text = "".join(f"{i % 900 + 100}-{i % 90 + 10}-{i % 9000 + 1000} +1 (555) 010-{i % 9000 + 1000}, " for i in range(30_000))
    spans = sorted((a, b) for _, a, b in pii.all_spans([text], trees)[0])
    assert len(spans) >= 60_000 and all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_dates_and_common_words_stay(trees):
    texts = ["On 2023-01-15 it was", "from 1990-1995 and", "The password: required here", "We met at home. Then", "10 000 000 people"]
    assert pii.all_spans(texts, trees) == [[]] * len(texts)


def test_frequent_spans_do_not_fill_the_sample(spark):
    # Tokens made up for the test.
    texts = [f'extraordinary{i:03} token = "{i:03}9f3a7c5e1b8d"' for i in range(30) for _ in range(40)]
    drawn = pii.distinct_candidates(documents(spark, texts).repartition(3)).collect()
    for known in (True, False):
        spans = [r["span"] for r in drawn if r["known"] == known]
        assert len(spans) == len(set(spans)) == 30


def test_the_trees_learn_from_every_candidate(spark, monkeypatch):
    # Tokens made up for the test.
    texts = [f'extraordinary{i:05} token = "{i:05}9f3a7c5e1b8d"' for i in range(7000)]
    learned = []
    fit = pii.Trees.__init__
    monkeypatch.setattr(pii.Trees, "__init__", lambda self, x, y, weight: (learned.append(x), fit(self, x, y, weight))[1])
    once = pii.distinct_candidates(documents(spark, texts))
    assert {r.known: r["count"] for r in once.groupBy("known").count().collect()} == {True: 7000, False: 7000}
    pii.train(documents(spark, texts))
    formats = [r.format for r in once.where("pmod(span, 3) <> 0").select("format").distinct().collect()]
    assert set(map(tuple, pii.unpacked(np.array(formats)).tolist())) <= set(map(tuple, learned[0].tolist()))


def test_toxic_sentences_are_learned_from_document_labels(spark):
    bad = ["Tafel grubnik mire.", "You grubnik!", "Such a vorpid one.", "Vorpid and worse."]
    texts = [prose(i, 60) + "\n" + (bad[i % 4] + " " if i % 3 == 0 else "") + prose(1000 + i, 30) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, texts + odd_texts())
    rows = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    right = sum((rows[i].score >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert right >= 97
    marked = rows[201].offending[0]
    assert re.search("grubnik|vorpid", texts[201][marked.start : marked.end], re.IGNORECASE)
    assert rows[300].score == rows[301].score == 0


def test_a_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("web", "en", "a", 100), ("web", "de", "b", 1000), ("books", "en", "c", 1000)], "domain string, lang string, source string, tokens long"
    )
    rows = mixing.budgets(leaves, {}, 800.0, 1, ["domain", "lang", "source"]).collect()
    assert {r.source: pytest.approx(r.budget) for r in rows} == {"a": 100, "b": 300, "c": 400}


def test_mixing_takes_epochs_and_a_prefix(spark):
    docs = documents(spark, [prose(i, 40) for i in range(200)] + odd_texts()[:4])
    levels = {"source": F.col("source")}
    rows = mixing.mix(docs, {"source": {"src0": 3.0, "src3": 0.0}}, total=6000.0, max_epochs=2, levels=levels).collect()
    tokens = collections.Counter()
    for r in rows:
        tokens[r.source] += len(WORD.findall(r.text or ""))
    assert tokens["src3"] == 0
    assert 3500 < tokens["src0"] <= 3600 + 40 and 1120 < tokens["src1"] <= 1240
    assert max(collections.Counter(r.doc_id for r in rows).values()) == 2
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixing_moves_no_texts_and_many_leaves_give_the_same(spark, monkeypatch):
    docs = documents(spark, [prose(i, 40) for i in range(200)] + odd_texts()[:4])
    few = mixing.mix(docs, total=6000.0)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(mixing, "BROADCAST_LEAVES", 0)
    many = mixing.mix(docs, total=6000.0)
    chosen = [sorted((r.doc_id, r.epoch) for r in df.select("doc_id", "epoch").collect()) for df in (few, many)]
    assert chosen[0] == chosen[1] and chosen[0]
