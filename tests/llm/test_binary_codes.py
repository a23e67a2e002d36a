"""Links and groups of vectors against a comparison of all pairs."""

import numpy as np
import pytest

from cohortflow.llm import binary_codes


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 32))
    near = [b + rng.normal(size=32) * rng.uniform(0.02, 0.25) for b in base[:60] for _ in range(rng.integers(1, 6))]
    x = np.concatenate([base, near, base[:5], base[:5]])
    rows = [(i, [float(f) for f in v], i % 3) for i, v in enumerate(x)]
    odd = [(5000, None, 0), (5001, [0.0] * 32, 0), (5002, [None] + [1.0] * 31, 0), (5003, [float("nan")] * 32, 0), (5004, [1.0, 2.0], 0)]
    got = {r["vec_id"]: r for r in binary_codes.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    want = linked.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert len(got) == len(rows) + len(odd) and (found <= want).all() and found.sum() >= 0.97 * want.sum()
    label = np.arange(len(x))
    for _ in range(20):
        label = np.array([label[m].min() for m in linked])
    assert np.mean([got[i]["component_id"] == label[i] for i in range(len(x))]) > 0.98
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(5000, 5005))


def linked_share(spark, vectors):
    """Links found of those that a comparison of all pairs finds; none may be added."""
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in binary_codes.near_duplicate_vectors(docs).collect()}
    found = want = 0
    for size in {len(v) for v in vectors}:
        at = [i for i, v in enumerate(vectors) if len(v) == size]
        unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in at])
        exact = (unit @ unit.T >= 0.95).sum(axis=1) - 1
        assert all(got[i] <= n for i, n in zip(at, exact))
        found, want = found + sum(got[i] for i in at), want + exact.sum()
    return found / want


def test_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(3)
    assert linked_share(spark, list(rng.normal(size=(1500, 64)) * 0.35 + rng.normal(size=64))) > 0.95


def test_two_vectors_alone(spark):
    v = np.random.default_rng(1).normal(size=64)
    assert linked_share(spark, [v, v + 1e-3]) == 1


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(2)
    base = [rng.normal(size=n) for n in [32] * 300 + [8] * 20]
    assert linked_share(spark, [v + rng.normal(size=len(v)) * 0.05 for v in base for _ in range(2)]) > 0.95


def test_empty_table(spark):
    assert binary_codes.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("vectors", [300, 50_000, 3_000_000, 1_000_000_000])
@pytest.mark.parametrize("size", [2, 64])
def test_pairs_at_the_least_cosine_share_a_key_in_tables_of_any_size(vectors, size):
    x = np.random.default_rng(8).normal(size=(6000, size))
    mean, matrix, bits = binary_codes.learn_tables(x[:3000], binary_codes.key_bits(vectors), 0.95)
    rest = x[3000:]
    keys, near = (binary_codes.table_keys(v, mean, matrix, bits) for v in (rest, binary_codes.partners(rest, 0.95, seed=1)))
    assert (keys == near).any(axis=1).mean() > 0.95
