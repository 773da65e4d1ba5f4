"""Tokenising operators against the tokenizer libraries, and round trips of the token files."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from quire.llm.byte_bpe import PATTERN, decode_texts, encode_texts, read_ranks
from quire.llm.token_files import pack, read_token_files, unpack, write_token_files

PARTS = ["a", "b", " ", " ", "\n", "\t", "'s", "é", "中", "1", "23", ",", "!", "the", " ing", "'ll", "\r\n", "😀", "\x0b",
         "　", " ", "\x1c", "\x85", "ß", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    # Made-up strings that mix letters, digits, marks and all kinds of white space.
    return [None, "", " ", "word " * 5000, *("".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(500))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(len(texts) - i, text, b"x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)


def test_byte_bpe_equals_the_library(documents, texts):
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_texts(encode_texts(documents, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[len(texts) - r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_token_files_keep_ids_and_order(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    write_token_files(documents, f"{tmp_path}/tokens", definition, end_id=7)
    start = 0
    rows = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[len(texts) - r["doc_id"]] or "", add_special_tokens=False).ids + [7]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(documents.where("false"), f"{tmp_path}/tokens", file.read())
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 9000])
@pytest.mark.parametrize("limit", [1, 2, 300, 60_000, 2**32 - 1])
def test_packing_round_trip(size, limit):
    ids = np.random.default_rng(size).integers(0, limit, size).astype(np.uint32)
    ids[5:6] = 2**32 - 1
    words, blocks = pack(ids)
    assert (unpack(words, blocks, size) == ids).all()
