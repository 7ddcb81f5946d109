"""Packed token ids: exact round trips, and the same ids as whole texts give."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tarmac.llm import tokens
from tarmac.llm.jobs import TOKENIZER_FILE, tokenized

DOCS = "doc_id bigint, text string, start bigint, ids string, part int"


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    cases = [np.zeros(0), np.zeros(1), np.ones(500), np.arange(300), np.array([2**64 - 1, 2**60, 2**60 - 1, 5, 2**63], "u8")]
    cases += [rng.integers(0, 1 << int(b), 700, dtype="u8") for b in range(1, 64, 3)]
    cases += [np.where(rng.random(3000) < 0.05, rng.integers(0, 2**63, 3000), rng.integers(0, 9, 3000))]
    for ids in cases:
        words, long_ids = tokens.pack(ids)
        assert (tokens.unpack(words, long_ids) == ids.astype("u8")).all()
    assert len(tokens.pack(np.ones(600))[0]) == 10 and len(tokens.pack(np.full(40, 30_000))[0]) == 10
    documents = [c.astype("u8") for c in cases]
    assert all((a == b).all() for a, b in zip(tokens.documents_of(
        tokens.block(np.concatenate(documents), np.cumsum([len(d) for d in documents]))), documents, strict=True))


def test_ids_are_those_of_whole_texts(spark, sf0001, monkeypatch):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    odd = ["", " \n", "Don't  STOP... it's 3.14, été É.É, ÿß ΑΣ ", "x y z\x1cw\x85v", "a<|endoftext|>b <|startoftext|>",
           "日本語 \U0001f600\U0001f600. a.́b .,., '.'", "ǅ İ ﬁ ½ ²", "w " * 30_000]
    rows = [(i * 3 % 11 - 2, t, 1, "clash", 1) for i, t in enumerate(odd)] + [(None, None, 1, "", 1), (50, "b", 1, "", 1), (50, "a a", 1, "", 1)]
    rows += [(100 + r.doc_id, r.text, 1, "", 1) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = sorted(tokenized(spark.createDataFrame(rows, DOCS)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -99 if i is None else i)
    texts = {r[0]: r[1] or "" for r in rows}
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id != 50:
            ids = [*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), texts[r.doc_id][:80]
    assert tokenized(spark.createDataFrame([], DOCS)).count() == 0


def test_workers_keep_no_words_after_a_task(monkeypatch):
    monkeypatch.setattr(tokens, "_words", {})
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    text = " ".join(f"word{i}" for i in range(5000))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["id", "text"])
    found = [d for out in tokens._encoder(tokenizer, 1)(iter([batch])) for data in out.column("block").to_pylist()
             for d in tokens.documents_of(data)]
    assert [d.tolist() for d in found] == [[*Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids, 1]]
    assert [list(words) for words in tokens._words.values()] == [[""]]


def test_control_strings_count_only_in_their_own_case(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    # Made-up texts.
    texts = ["One <|ENDOFTEXT|> Two", "x<|EndOfText|>y É", "A <|endoftext|> B <|STARTOFTEXT|>", "Plain WORDS, too."]
    got = tokenized(spark.createDataFrame([(i, t, 1, "", 1) for i, t in enumerate(texts)], DOCS)).collect()
    want = {i: [*whole.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids_crc32 for r in got} == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in want.items()}
