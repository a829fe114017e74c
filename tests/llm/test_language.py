import itertools
import math
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import language as L


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = L.fit_language_model(docs.where(~held_out), rows_per_language=300)
    found = L.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, rows = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 2000 and right > 0.98
    kept = L.with_language(docs, model)
    assert kept.columns == docs.columns and kept.count() > 0.99 * docs.count()


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(30, 3)) * 3
    starts = np.array([0, 6, 6, 7, 12])
    numbers = rng.integers(0, 30, 12)
    path = L._viterbi(scores, numbers, starts, 2.0)
    for a, b in zip(starts[:-1], starts[1:]):
        def value(p):
            return sum(scores[n, s] for n, s in zip(numbers[a:b], p)) - 2 * sum(x != y for x, y in zip(p, p[1:]))
        assert math.isclose(value(path[a:b]), max(map(value, itertools.product(range(3), repeat=b - a))))


def test_every_label_is_learned(spark):
    """Made-up labels, more than ten thousand."""
    labelled = spark.range(10_500).select(F.lit("ab").alias("text"), F.concat(F.lit("x"), "id").alias("lang"))
    assert len(L.fit_language_model(labelled).languages) == 10_500


def test_odd_texts_and_spans(spark):
    greek, latin = "το παιδί τρώει ένα μήλο στο σπίτι ", "the child eats an apple in the house "
    labelled = spark.createDataFrame([(greek * 5, "el"), (latin * 5, "en"), (latin, None), (None, "en")], "text string, lang string")
    model = L.fit_language_model(labelled)
    texts = [None, "", "123 ½ !?", latin * 3 + greek * 2, greek, "дом"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = sorted(L.identify(docs, model).collect())
    assert [r.lang_pred for r in found[:5]] == ["und", "und", "und", "en", "el"] and found[0].score == 0
    assert [tuple(s) for s in found[3].spans] == [("en", 0, 24), ("el", 24, 38)]
    assert sorted(r.doc_id for r in L.with_language(docs, model).collect()) == [3, 4, 5]
    nothing = L.fit_language_model(labelled.limit(0))
    assert {r.lang_pred for r in L.identify(docs, nothing).collect()} == {"und"}
    assert L.identify(docs.limit(0), model).count() == 0


def test_documents_in_many_languages_stay(spark):
    """Made-up languages with alphabets of their own; one text is split evenly over six."""
    words = {f"l{i}": " ".join(chr(97 + 4 * i + j) * 3 for j in range(4)) for i in range(6)}
    labelled = spark.createDataFrame([(text, lang) for lang, text in words.items()], "text string, lang string")
    model = L.fit_language_model(labelled)
    docs = spark.createDataFrame([(1, " ".join(words.values()), None), (1, "12 !", "l0"), (2, words["l3"], None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, L.with_language(docs, model).select("doc_id", "lang").collect())) == [(1, "l0"), (2, "l3")]
    assert L.with_language(docs, L.fit_language_model(labelled.limit(0))).count() == 2


def test_many_languages_need_little_memory():
    """Two hundred made-up languages with 5,000 trigrams each, a million in all."""
    rng = np.random.default_rng(1)
    letters = np.array([chr(c) for c in range(0x4E00, 0x4E00 + 130)])
    codes = rng.integers(0, 130**3, 200 * 5_000)
    grams = np.char.add(np.char.add(letters[codes // 16900], letters[codes // 130 % 130]), letters[codes % 130])
    counts = pa.table({"lang": np.repeat([f"l{i}" for i in range(200)], 5_000), "gram": grams, "n": rng.integers(1, 9, len(codes))})
    tracemalloc.start()
    try:
        model = L.LanguageModel(counts, 12.0)
        langs, _, _ = L._label([f"{grams[70_001]}{grams[70_001]}" * 3, grams[5]], model)
        assert tracemalloc.get_traced_memory()[1] < 450e6 and len(model.grams) > 700_000
    finally:
        tracemalloc.stop()
    assert langs[0] in model.languages


def test_ties_go_to_the_first_name_and_repeated_rows_are_labelled_alike(spark):
    """Two made-up languages that no word tells apart."""
    labelled = spark.createDataFrame([("same words here", "b"), ("same words here", "a")], "text string, lang string")
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (2, "here " * 200_000)], "doc_id long, text string")
    found = sorted(tuple(r)[:3] for r in L.identify(docs, L.fit_language_model(labelled)).collect())
    assert found == [(1, "a", 1.0), (1, "a", 1.0), (2, "a", 1.0)]
