"""Aligned tokens against an alignment worked out text by text."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lampyris.llm import alignment, pieces, token_files
from tests.llm.samples import documents, odd_texts, prose


def test_sparse_product_equals_the_dense_one():
    random = np.random.default_rng(1)
    a, b = random.integers(0, 2, (7, 5)), random.integers(0, 2, (5, 6))
    made = alignment.Matrix.of_ones(*np.nonzero(a), 7).times(alignment.Matrix.of_ones(*np.nonzero(b), 5))
    dense = np.zeros((7, 6), int)
    dense[made.rows(), made.columns] = made.values
    assert (dense == a @ b).all()


def aligned(tokenizer, processor, vocabularies, text):
    """The token ids of both sides, and for each group of a text where its last tokens stand."""
    whole = (" " + (text or "")).encode()
    ids = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, processor.encode(text or "")
    spelled = [[v.tokens[i] for i in side] for v, side in zip(vocabularies, ids)]
    if not text or any(b"".join(s) != whole for s in spelled):
        return None
    ends = [{int(end): i for i, end in enumerate(np.cumsum([len(t) for t in s]))} for s in spelled]
    return ids, [(ends[0][cut], ends[1][cut]) for cut in sorted(set(ends[0]) & set(ends[1]))]


def test_alignment_equals_that_of_single_texts(spark):
    texts = odd_texts() + ["a ", "a  ", " a\n b", "x▁y", "<|endoftext|> hi </s>", "it's 12,5%\r\n\tx", "a\0b", prose(5, 300)]
    definition, model = token_files.tokenizer_definition(), pieces.model_file()
    tokenizer, processor = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    vocabularies = alignment.byte_level(tokenizer), alignment.piece_level(processor)
    expected = [aligned(tokenizer, processor, vocabularies, t) for t in texts]
    counts = Counter((a[i], b[j]) for (a, b), groups in filter(None, expected) for i, j in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)

    rows = alignment.align(documents(spark, texts), definition, model).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert (r.kept, r.Score) == ("own", 7)
        if expected[r.doc_id] is None:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (0, 0, 0, 0, 0, 0, "")
            continue
        (a, b), groups = expected[r.doc_id]
        found = [counts[a[i], b[j]] for i, j in groups]
        starts = [(0, 0)] + [(i + 1, j + 1) for i, j in groups]
        text = ";".join(
            ",".join(map(str, a[s[0] : e[0] + 1])) + "|" + ",".join(map(str, b[s[1] : e[1] + 1])) for s, e in zip(starts, groups)
        )
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.count_sum) == (len(a), len(b), len(groups), len(groups), sum(found))
        assert r.n_best == sum(n == highest[b[j]] for n, (_, j) in zip(found, groups))
        assert r.groups_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert alignment.align(documents(spark, texts).limit(0), definition, model).collect() == []
