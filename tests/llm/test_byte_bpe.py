"""Byte-level BPE against the library that the rank files are made for, and the round trip."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from ledgerflow.llm.byte_bpe import decode_ids, encode_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _texts():
    rng = random.Random(4)
    alphabets = ("ab ", "a-.,  \n", "aé  -", ".,'s d", "的 是我　　a", "  a1é!\x1c\x85", "👩‍🚀é ")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for letters in alphabets for _ in range(40)]
    return [None, "", " ", "it's  HERE's\n\n x", "a" * 3000, "word " * 200_000, *texts, texts[3], texts[3]]


@pytest.fixture(scope="module")
def encoded(spark):
    rows = [(i, text, "x") for i, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    return encode_texts(docs, FILE).cache()


def test_ids_and_places_are_those_of_the_library(encoded):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(FILE).read_bytes().splitlines())}
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts, rows = _texts(), encoded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.places == (library.decode_with_offsets(row.ids)[1] if text else [])


def test_decoding_gives_the_bytes_back_also_within_characters(encoded, spark):
    texts = _texts()
    for row in decode_ids(encoded, FILE).collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    rocket = encoded.where("size(ids) > size(array_distinct(places))").orderBy("doc_id").first()
    alone = [(i, [token]) for i, token in enumerate(rocket.ids)]
    pieces = decode_ids(spark.createDataFrame(alone, "doc_id long, ids array<int>"), FILE).orderBy("doc_id").collect()
    assert b"".join(bytes(piece.decoded) for piece in pieces) == texts[rocket.doc_id].encode()


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(nothing, FILE), FILE).count() == 0
