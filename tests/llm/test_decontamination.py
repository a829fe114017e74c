import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination as D
from tests.llm.brute import LOWER


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, width=10):
    windows = {}
    for name, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - width + 1)) if words else ():
            windows.setdefault(tuple(words[i : i + width]), set()).add(str(name) if name is not None else "null")
    result = {}
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        result[i] = (len(words), len(hit), sorted(found))
    return result


def longest_matches(docs, items, width=10):
    """Every pair of places from which item and document agree for `width` words, or for a whole shorter item."""
    texts, result = {(str(name) if name is not None else "null", text) for name, text in items}, {}
    for i, text in docs:
        words, result[i] = words_of(text), []
        for name, item in ((name, words_of(item)) for name, item in texts):
            for a in range(len(item)):
                for b in range(len(words)):
                    n = 0
                    while a + n < len(item) and b + n < len(words) and item[a + n] == words[b + n]:
                        n += 1
                    if n >= min(width, len(item)) and not (a and b and item[a - 1] == words[b - 1]):
                        result[i].append((name, a, b, b + n))
        result[i].sort()
    return result


def test_repeated_words_and_rows(spark):
    """One word over and over, in the item and in a very long text, sent twice."""
    docs = spark.createDataFrame([(1, "la " * 60_000), (1, "la " * 60_000), (2, "lo " * 60_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "la " * 40)], "item_id long, text string")
    found = sorted(D.benchmark_matches(docs, items).select("doc_id", "n_hit").collect())
    assert [tuple(r) for r in found] == [(1, 60_000), (1, 60_000), (2, 0)]
    assert [r.doc_id for r in D.without_benchmark_passages(docs, items).collect()] == [2]


def made_up_tables():
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Straße", "x1", "an", "é", "zz", "a" * 70])
    items = [(i, " ".join(word() for _ in range(rng.choice([12, 25])))) for i in range(8)]
    items += [(8, "rare-word"), (9, ""), (10, None), (None, items[0][1]), (2, "second text, same item!"), (3, items[3][1])]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(30))]
        for _ in range(rng.randrange(3)):
            text = rng.choice(items)[1] or ""
            parts.append(text[rng.randrange(20) :].upper().replace(" ", ", "))
        docs.append((i, " | ".join(parts)))
    docs += [(60, None), (61, ""), (62, "Rare\nWord"), (63, "rare"), (64, "word"), (65, "...")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [16_000_000, 400])
def test_matches_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(D, "BLOCK_BYTES", block_bytes)
    docs, items = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash"))
    found = D.benchmark_matches(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    wanted = expected(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == wanted
    assert {r.doc_id: sorted(map(tuple, r.matches)) for r in found} == longest_matches(docs, items)
    clean = D.without_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in wanted.items() if not x[1]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert D.benchmark_matches(none, items).count() == 0
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert D.benchmark_matches(docs, items.limit(0)).first().n_hit == 0
