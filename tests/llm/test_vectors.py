"""Near-duplicate vectors against all pairs, with made-up vectors."""

import numpy as np

from scorecast.llm import vector_dedup


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + 0.05 * random.normal(size=(20, 16)), base[:5]])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0] * 3), (904, [None] * 16)]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    out = {r["vec_id"]: r for r in vector_dedup.near_duplicates(table).collect()}
    assert [out[i]["n_links"] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [out[i]["component_id"] for i in range(60, 85)] == [*range(20), *range(5)]
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i, _ in odd)


def test_vectors_of_each_length_are_compared(spark):
    random = np.random.default_rng(5)
    rows = [(size * 100 + i, v.tolist()) for size in (1, 8, 16, 40) for i, v in enumerate(random.normal(size=(12, size)))]
    copies = [(i + 50, [2 * x for x in v]) for i, v in rows if i % 100 < 6]
    odd = [(9000, [1.0] * 50), (9001, [None] * 60), (9002, [])]
    near = {i: [j for j, w in rows + copies if len(v) == len(w) and np.dot(v, w) >= 0.95 * np.linalg.norm(v) * np.linalg.norm(w)]
            for i, v in rows + copies}
    table = spark.createDataFrame(rows + copies + odd, "vec_id long, embedding array<double>")
    out = {r["vec_id"]: r for r in vector_dedup.near_duplicates(table).collect()}
    assert {i: out[i]["n_links"] for i in near} == {i: len(found) - 1 for i, found in near.items()}
    assert all(out[i]["component_id"] == out[i - 50]["component_id"] for i, _ in copies)
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i, _ in odd)


def test_empty_table(spark):
    assert vector_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
