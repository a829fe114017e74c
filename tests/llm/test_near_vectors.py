from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import near_vectors as N
from tests.llm.brute import groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows):
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v, _ in rows]

    def linked(i, j):
        a, b = units[i], units[j]
        return a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95

    roots = groups(len(rows), linked)
    return {
        i: (sum(linked(i, j) for j in range(len(rows)) if j != i), roots[i], roots[i] == i) for i in range(len(rows))
    }


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 20)
    monkeypatch.setattr(N, "GROUP_BYTES", 35 * 16 * 8)
    rng = np.random.default_rng(3)
    vectors = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1]]
    for size, spread in [(60, 0.05), (30, 0.08), (2, 0.05), (2, 0.05), (1, 0)] + [(1, 0)] * 150:
        centre = rng.normal(size=16)
        vectors += (centre + rng.normal(size=(size, 16)) * spread * np.linalg.norm(centre) / 2).tolist()
    vectors += [vectors[9]] * 25 + [[float("-inf"), *[1.0] * 15], [float("inf"), None, *[1.0] * 14]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("clash"))
    found = {r.vec_id: tuple(r)[1:] for r in N.near_vectors(table).collect()}
    assert found == expected(rows)


def test_hubs_of_different_sizes_are_compared_alone():
    rng = np.random.default_rng(5)
    hubs, found, wanted = np.repeat([1, 2, 3, 4], [3, 9, 1, 20]), set(), set()
    keys, bars, vectors = rng.permutation(33), rng.uniform(-0.2, 0.2, 33), rng.normal(size=(33, 8))
    columns = [pa.array(hubs), pa.array(keys), pa.array(bars), pa.array(vectors.tolist())]
    batch = pa.RecordBatch.from_arrays(columns, ["hub", "key", "bar", "embedding"])
    for part in N._at_hubs(iter([batch]), partial(N._neighbours, threshold=0.95, most=2)):
        found |= {(a, b) for a, b, similarity in zip(*part.to_pydict().values()) if similarity is not None}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(33):
        others = sorted((j for j in np.flatnonzero(hubs == hubs[i]) if j != i), key=lambda j: -units[i] @ units[j])
        wanted |= {(keys[i], keys[j]) for j in others[:2] if units[i] @ units[j] > bars[i]}
    assert found == wanted


def test_rare_links_in_a_large_table(spark):
    """Random vectors, 400 of which have a made-up near-duplicate."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(60_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.normal(size=(400, 32))
    aside -= (aside * vectors[:400]).sum(axis=1, keepdims=True) * vectors[:400]
    twins = 0.953 * vectors[:400] + np.sqrt(1 - 0.953**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([vectors, twins]).tolist()))
    found = N.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(8))
    pairs = {(r.vec_id, r.component_id) for r in found.where("not kept").collect()}
    assert len(pairs & {(60_000 + i, i) for i in range(400)}) >= 396


def test_empty_table(spark):
    assert N.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_repeat_an_id_are_vectors_of_their_own(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (7, [1.0, 0.01], 1), (7, [0.0, 1.0], 1)]
    found = sorted(map(tuple, N.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [(5, 2, 5, True), (5, 2, 5, True), (7, 0, 7, True), (7, 2, 5, False)]
