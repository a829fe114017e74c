import os

import pytest
from tokenizers import Tokenizer

from quarry.llm.token_counts import TokenCounter, count_tokens

#: Made up to be hard to splice: long words, runs of spaces, contractions and special tokens.
HARD = {
    "plain": "The quick brown fox doesn't jump over 12345 lazy dogs. " * 40,
    "one word": "x" * 3000,
    "spaces": "a" + " " * 1500 + "b" + "\n \n" * 500 + "c",
    "contractions": "we'll they're I'd it's 's 'll 're " * 60,
    "special": "<|endoftext|>" * 120 + "<|endoftext" + "|>x<|endoftext|><|" * 30,
    "accents": "é̀ naïve Ελλάδα 漢字かな 🙂🙂 " * 70,
    "mixed": ("word" * 200 + "  ") * 3 + "ok. " * 100 + "z" * 900,
}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", HARD)
@pytest.mark.parametrize("chunk, overlap", [(40, 8), (97, 20), (500, 30)])
def test_spliced_chunks_count_as_the_whole_text(tokenizer_file, name, chunk, overlap):
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    text = HARD[name]
    assert counter.count_long(text, chunk, overlap) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_odd_rows(spark, tokenizer_file):
    """Null and empty texts, repeated ids, a very long text, other columns and no rows at all."""
    long = HARD["plain"] * 100
    rows = [(1, None, 9), (2, "", 9), (3, "Hello world", 9), (3, "Hello world", 9), (None, "é", 9), (4, long, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    expected = len(Tokenizer.from_file(tokenizer_file).encode(long, add_special_tokens=False).ids)
    found = sorted(map(tuple, count_tokens(docs, tokenizer_file).collect()), key=str)
    assert found == sorted([(1, 0, 0), (2, 0, 0), (3, 11, 2), (3, 11, 2), (None, 2, 1), (4, len(long), expected)], key=str)
    assert count_tokens(docs.limit(0), tokenizer_file).count() == 0
