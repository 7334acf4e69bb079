"""Forced-boundary encoding against the public tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wellcast.llm import boundaries


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def texts() -> list[str | None]:
    draw = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "é", "漢", "'s", "'", "12", "tion", "the", "!!", "\x1c", "\x85", "　", " ", "\xa0", "😀", "____", "^'s", "qz", "zx", "<|endoftext|>", "'ll", "—", "x" * 40, "\0"]
    return [None, "", " ", "\n\n", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(5000)), "the river rose " * 20_000, "a" * 3000]


def test_ids_equal_the_library(tokenizer):
    library, encoder = Tokenizer.from_str(tokenizer), boundaries.Encoder(tokenizer)
    rows = texts()
    ids, counts = encoder.encode(pa.array(rows))
    for text, found in zip(rows, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert encoder.decode(found).decode() == (text or "")


def test_round_trip(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(boundaries, "SLICE_BYTES", 1000)
    rows = [(i, text, "x", b"y") for i, text in enumerate(texts()[:300])] + [(1, "", "x", None), (None, "no id", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, ids binary")
    decoded = boundaries.decode(boundaries.encode(documents, tokenizer), tokenizer).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in decoded) == sorted((-1 if r[0] is None else r[0], r[1] or "") for r in rows)
    assert boundaries.encode(documents.limit(0), tokenizer).isEmpty()


def test_foreign_ids_decode_with_replacement(spark, tokenizer):
    encoder = boundaries.Encoder(tokenizer)
    half = np.flatnonzero(encoder.token_length == 1)
    byte = next(i for i in half if encoder.token_bytes[encoder.token_start[i]] == 0xC3)
    encoded = spark.createDataFrame([(1, np.array([byte], np.uint32).tobytes()), (2, None)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in boundaries.decode(encoded, tokenizer).collect()} == {1: "�", 2: ""}
