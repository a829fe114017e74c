"""The queries over whole tables: their columns, and digests against plain versions."""

from hashlib import sha256

import pytest

from quarry.llm import queries as Q
from quarry.llm.secret_scan import KINDS
from tests.llm.brute import shingle_set
from tests.llm.test_decontamination import expected as benchmark_words
from tests.llm.test_secret_scan import plain


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def test_secrets(spark, small, texts):
    rows = Q.document_secrets(spark, small).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        found = plain(texts[r.doc_id])
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in found) for i in range(3)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_benchmark_matches(spark, small, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    wanted = benchmark_words(texts.items(), items)
    for r in Q.benchmark_matches(spark, small).collect():
        n_words, n_hit, found = wanted[r.doc_id]
        digest = sha256(",".join(found).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, n_words, n_hit, len(found), digest, n_hit > 0)


def test_groups_shards_languages_and_vectors(spark, small, texts):
    rows = Q.document_groups(spark, small).collect()
    assert all(r.n_shingles == len(shingle_set(texts[r.doc_id], 3)) for r in rows) and len(rows) == len(texts)
    shards = Q.document_shards(spark, small).collect()
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.grown_shard in (r.shard, 16) for r in shards)
    assert {r.shard for r in shards} <= set(range(16)) and len(shards) == len(texts)
    languages = Q.document_languages(spark, small)
    assert languages.columns == ["doc_id", "held_out", "lang_pred", "score"] and languages.count() == len(texts)
    assert Q.vector_groups(spark, small).columns == ["vec_id", "n_links", "component_id", "kept"]
