import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as module
from quarry.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, positives=5, negatives=10):
    usable = [(i, np.floor(256 * np.array(v, np.float64)), label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, a, label in usable:
        if anchor % 10:
            continue
        scored = [(-int(a @ v), i, other) for i, v, other in usable if i != anchor and len(v) == len(a)]
        for best, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            fits = sorted(s for s in scored if s[2] != label and -30 * best <= -100 * s[0] <= -90 * best)
            found += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def made_up_vectors(clustered):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 8))
    rows = []
    for i in range(600):
        vector = centres[i % 12] + 0.1 * rng.standard_normal(8) if clustered else np.round(rng.standard_normal(8), 1)
        rows.append((i, (vector / np.linalg.norm(vector)).astype(np.float32).tolist(), int(rng.integers(4)), "x"))
    return rows


@pytest.mark.parametrize("clustered", [True, False])
def test_negatives_are_those_of_a_comparison_with_all(spark, monkeypatch, clustered):
    monkeypatch.setattr(module, "ANCHORS", 25)
    rows = made_up_vectors(clustered)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows)


def test_odd_rows(spark):
    """Equal vectors, nulls, other lengths, a lone label, an extra column and no rows at all."""
    rows = [(i, [1.0, 0.5, 0.1 * (i % 3)], i % 2, "x") for i in range(40)]
    rows += [(50, None, 1, "x"), (60, [1.0, None, 0.0], 1, "x"), (70, [1.0, float("nan"), 0.0], 0, "x"), (80, [1.0, 0.0, 0.0], None, "x")]
    rows += [(90, [0.7], 1, "x"), (91, [0.9], 1, "x"), (92, [0.6], 0, "x"), (100, [0.5, 0.5, 0.5], 7, "x"), (110, [0.0, 0.0, 0.0], 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_search_visits_few_cells_of_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-200, 200, (40, 16)), 50, axis=0) + rng.integers(-3, 4, (2000, 16))
    cells = np.repeat(np.arange(40, dtype=np.int32), 50)
    part = pa.RecordBatch.from_pydict({
        "vec_id": pa.array(np.arange(2000)), "vector": pa.array(vectors.astype(np.float32).tolist(), pa.list_(pa.float32())),
        "cell_a": cells, "cell_b": cells})
    index, anchor, seen = module.CellIndex(part, np.zeros(2000, np.int64)), vectors[0].astype(float), 0
    best = np.sort(vectors @ anchor)[-10]
    for bound, rows in index.visit(anchor):
        if bound < best:
            break
        seen += len(rows)
    assert 50 <= seen < 500
