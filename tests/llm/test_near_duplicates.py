import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import near_duplicates as N
from tests.llm.brute import groups, shingle_set

SCHEMA = "doc_id long, text string, lang string"


def varied_texts(seed=3):
    """Invented texts: copies, edited copies around the threshold, short, empty and null ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three", "é a\x00b", "é a\x00b c"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([8, 40, 200]))]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper() if edits == 1 else " ".join(copy))
    return texts


def expected(texts, width, percent):
    sets = [shingle_set(t, width) for t in texts]

    def linked(i, j):
        return bool(sets[i] and sets[j]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])

    return {i: (len(sets[i]), root, root == i) for i, root in enumerate(groups(len(texts), linked))}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    texts = varied_texts()
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    assert found(N.near_duplicates(docs, width, percent)) == expected(texts, width, percent)


@pytest.mark.parametrize("representatives", [0, 16])
def test_large_groups_are_cut_into_blocks(spark, monkeypatch, representatives):
    """Without representatives, all links between blocks are left to the comparison of what is apart."""
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(N, "REPRESENTATIVES", representatives)
    texts = [" ".join(f"w{j if j != i else -i}" for j in range(300)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA)
    assert found(N.near_duplicates(docs, 3, 85, node_limit=4)) == expected(texts, 3, 85)


def test_texts_sent_grow_in_proportion_to_a_group(spark, monkeypatch, tmp_path):
    """A made-up group of near copies in many blocks: each text is compared in about one of them."""
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 3000)
    sent = spark.sparkContext.accumulator(0)
    linked = N._linked

    def counted(batches, width, percent):
        def passed():
            for batch in batches:
                sent.add(batch.num_rows)
                yield batch
        return linked(passed(), width=width, percent=percent)

    monkeypatch.setattr(N, "_linked", counted)
    texts = [" ".join(f"w{j}" if j != i % 100 else f"x{i}" for j in range(100)) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA)
    assert {r.component_id for r in N.near_duplicates(docs, 3, 85).collect()} == {0}
    blocks = 1500 * 98 // 3000 + 1
    assert 1500 <= sent.value < 1500 + 3 * N.REPRESENTATIVES * blocks


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (None, "a b c d e f", "z"),
            (None, "p q", "n"), (None, "p q", "n"), (5, None, "e"), (6, "", "e"), (1, "other words here", "r")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = N.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, left.collect())) == sorted(
        map(repr, spark.createDataFrame([rows[1], rows[4], rows[6], rows[7], rows[8]], SCHEMA).collect())
    )


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumns({"text_key": F.lit(1), "component": F.lit("c")})
    assert N.near_duplicates(docs).count() == 0
    assert N.without_near_duplicates(docs).columns == docs.columns
