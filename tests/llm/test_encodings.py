"""Round trips of encodings and formats, and fingerprints against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lampyris.llm import chat, fingerprints, pieces, token_files
from lampyris.session import new_folder
from tests.llm.samples import documents, odd_texts, prose


def texts():
    return odd_texts() + ["  two  spaces\n\n and\ttabs ", "it's 12,5% <|endoftext|> </s>", "aaaa" * 40, "a  b   c"]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    model = pieces.model_file()
    known = SentencePieceProcessor(model_proto=model)
    rows = pieces.decode(pieces.encode(documents(spark, texts()), model), model).collect()
    assert len(rows) == len(texts())
    for r in rows:
        text = texts()[r.doc_id] or ""
        assert r.pieces == known.encode(text)
        assert r.decoded == text


def test_pieces_with_clashing_columns_and_without_rows(spark):
    model = pieces.model_file()
    columns = "doc_id long, text string, pieces string, decoded string, block int, word string"
    docs = spark.createDataFrame([(1, "one  two", "x", "x", 7, "w"), (1, "one  two", "x", "x", 7, "w"), (2, None, None, None, None, None)], columns)
    rows = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded, r.block, r.word) for r in rows] == [(1, "one  two", 7, "w")] * 2 + [(2, "", None, None)]
    assert rows[0].pieces == rows[1].pieces and rows[2].pieces == []
    assert pieces.decode(pieces.encode(docs.limit(0), model), model).collect() == []


def test_no_task_encodes_two_blocks(spark, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 10_000)
    docs = documents(spark, [prose(i, 60) for i in range(600)])
    n = 1 + docs.agg(F.sum(F.octet_length("text"))).first()[0] // 10_000
    tasks = pieces.encode(docs, pieces.model_file()).groupBy(F.spark_partition_id()).count().count()
    assert tasks == n > 10


def test_pieces_of_many_blocks_and_of_texts_without_spaces(spark, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 20_000)  # so that blocks share common words
    model = pieces.model_file()
    known = SentencePieceProcessor(model_proto=model)
    whole = prose(8, 150_000).replace(" ", "")
    made = [prose(i, 2000) for i in range(30)] + [whole, "漢字" + whole[:5000] + "\n" + whole[:3000], "x" * 5001]
    rows = pieces.encode(documents(spark, made), model).collect()
    assert len(rows) == len(made)
    for r in rows:
        assert r.pieces == known.encode(made[r.doc_id])


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_return_the_ids(spark, bits):
    definition = token_files.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    folder = new_folder(spark, "tokens")
    made = texts() + [prose(4, 40_000), "one <|endoftext|>two<|endoftext|>  <|endoftext |> three  <|endoftext|>", "<|endoftext|>"]
    token_files.write_tokens(documents(spark, made), folder, definition, bits)
    start = 0
    for r in token_files.read_tokens(spark, folder, bits).orderBy("start").collect():
        text = made[r.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


# The messages below are made up for the test.
def test_best_branch_of_a_reply_tree(spark):
    marks = "<|im_end|>\n<\\|im_start|> [INST] \\ <</SYS>> </s>"
    rows = [
        (1, 10, None, "user", "root", 0.0),
        (1, 11, 10, "assistant", "weak", 0.1),
        (1, 12, 10, "assistant", marks, 0.9),
        (1, 13, 12, "us\ner%0A", None, 0.0),
        (1, 14, 13, "assistant", "é last", 0.5),
        (2, 20, 99, "user", "its parent is missing", None),
        (3, 30, 31, "user", "a circle", 1.0),
        (3, 31, 30, "user", "a circle", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    made = chat.format_trees(messages, branches=2)
    found = made.select(
        "tree_id", "branch", chat.turns_of(F.col("formatted")).alias("turns"), chat.target_texts(F.col("formatted"), F.col("targets")).alias("aims")
    ).collect()
    by = {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.aims) for r in found}
    assert by == {
        (1, 1): ([("user", "root"), ("assistant", marks), ("us\ner%0A", ""), ("assistant", "é last")], [marks, "é last"]),
        (1, 2): ([("user", "root"), ("assistant", "weak")], ["weak"]),
        (2, 1): ([("user", "its parent is missing")], []),
    }
    assert chat.format_trees(messages.limit(0)).count() == 0


def test_fingerprints_within_the_radius(spark):
    base = 0x0F1E2D3C4B5A6978
    near = [base, base ^ 1, base ^ (7 << 20), base ^ (1 << 63) ^ 5, base ^ 15, base ^ (0xF << 40)]
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in near]
    table = spark.createDataFrame(signed, "fingerprint long")
    found = sorted(map(tuple, fingerprints.within_radius(table, table).collect()))
    assert found == sorted((a, b) for (a,) in signed for (b,) in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = fingerprints.fingerprints(documents(spark, odd_texts()), ["doc_id"]).collect()
    made = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == len(odd_texts()) and made[0] == made[1] and made[4] == made[5] != made[6]
