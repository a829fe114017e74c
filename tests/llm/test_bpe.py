import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe

TEXTS = [
    None, "", " ", "Hello  World's 123 test", "<|startoftext|>A<|endoftext|> b", "ΟΔΥΣΣΕΥΣ İstanbul ŒUVRE", "é café x",
    "a\x1cb\x85c　d\x00", "日本語テキスト 😀😀 ½ ²", "don'T we'll", "x" * 500, "ab" * 300 + "\n" + "é" * 90, "!!!???...", "ﬁ ß ẞ",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_texts_as_the_library(spark, tokenizer_file, sf001):
    library = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(1)
    mixed = ["".join(rng.choice("abcde 'éß1٣.\t") for _ in range(200)) for _ in range(50)]
    table = spark.createDataFrame(list(enumerate(TEXTS + mixed)), "doc_id long, text string")
    table = table.union(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(table, tokenizer_file), tokenizer_file).collect()}
    for row in table.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[row.doc_id].token_ids, "<u4").tolist() == ids, row.text
        assert found[row.doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_alike(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        words = bpe.WordBpe(file.read())
    rng = random.Random(2)
    for _ in range(300):
        ids = [words.inner[ord(rng.choice("aeinrst"))] for _ in range(rng.randrange(1, 40))]
        assert words._merge_short(list(ids)) == words._merge_long(list(ids))


def test_empty_table(spark, tokenizer_file):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


def test_very_long_and_repeated_texts(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    text = "A long tale, told twice. " * 20_000 + "z" * 3_000
    table = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    found = sorted(bpe.decode(bpe.encode(table, tokenizer_file), tokenizer_file).collect())
    ids = library.encode(text, add_special_tokens=False).ids
    assert [r.doc_id for r in found] == [1, 1, 2]
    for row in found[:2]:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
