"""Token counts and token shards against the tokenizers library."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from costlens.llm.token_counts import TokenCounter, with_token_counts
from costlens.llm.token_store import read_token_shards, stored_documents, write_token_shards
from costlens.llm.wavelet import WaveletMatrix

# Made-up texts with white space, scripts and special strings that tokenizers treat in their own ways.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "Hello world", "Hello  world", "two   spaces  \n\n here\t\ttabs ", "it's we'll they'VE",
    "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "<|endoftext|", "naïve café 東京 😀👍🏽 Привет мир", "x y   z　w",
    "1234567 3.14 $%&*() ...", "\x1c a\x1d b\x85c", "a" * 3000, "ab" * 2000 + " end", " ".join(["word"] * 5000), "\r\n \r\n x",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text("utf-8")


def random_texts(n):
    rng = random.Random(5)
    alphabet = ["a", "e", "th", "ing", " ", "  ", "\n", "'s", "Z", "é", "東", "9", "!", "\t", "<|endoftext|>", " "]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(n)]


def test_merging_counts_what_the_library_counts(tokenizer_json):
    library, counter = Tokenizer.from_str(tokenizer_json), TokenCounter(tokenizer_json)
    for text in TEXTS + random_texts(2000):
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)[:80]


def test_counts_keep_rows_and_other_columns(spark, tokenizer_json):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, n_tokens string")
    got = with_token_counts(docs, tokenizer_json, 1).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 3, 2, True), (1, 3, 2, True), (None, 0, 0, False)]
    assert with_token_counts(docs.limit(0), tokenizer_json, 1).collect() == []


@pytest.mark.parametrize("size,width", [(0, 3), (1, 1), (1000, 5), (5000, 16), (3000, 17)])
def test_wavelet_matrix_answers_like_a_list(size, width):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 1 << width, size) if size != 5000 else rng.integers(0, 40, size)
    matrix = WaveletMatrix.build(values, width)
    assert matrix.values().tolist() == values.tolist()
    for at in range(0, size, 97):
        value = int(values[at])
        assert matrix.value_at(at) == value
        assert matrix.count(value, at) == int((values[:at] == value).sum())
        assert matrix.find(value, matrix.count(value, at)) == at
    assert matrix.count(1 << width) == 0
    with pytest.raises(IndexError):
        matrix.value_at(size)


@pytest.mark.parametrize("shard_ids", [1, 500, 1 << 22])
def test_shards_give_back_the_library_ids(spark, scratch, tokenizer_json, shard_ids):
    library = Tokenizer.from_str(tokenizer_json)
    rows = [(n * 7 % 101, text, "s") for n, text in enumerate(TEXTS + random_texts(40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_token_shards(docs, f"{scratch}/shards", tokenizer_json, 2, shard_ids)
    got = stored_documents(read_token_shards(spark, f"{scratch}/shards")).orderBy("doc_id").collect()
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected


def test_shards_of_repeated_and_missing_ids(spark, scratch, tokenizer_json):
    docs = spark.createDataFrame([(3, "b"), (3, "b"), (3, "a c"), (None, "none"), (1, None)], "doc_id long, text string")
    write_token_shards(docs, f"{scratch}/odd", tokenizer_json, 2)
    got = stored_documents(read_token_shards(spark, f"{scratch}/odd")).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 2), (1, 2, 1), (3, 3, 3), (3, 6, 2), (3, 8, 2)]
    write_token_shards(docs.limit(0), f"{scratch}/none", tokenizer_json, 2)
    assert stored_documents(read_token_shards(spark, f"{scratch}/none")).collect() == []
