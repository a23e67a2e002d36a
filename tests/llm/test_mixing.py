"""Quotas, flow and choice on small inputs whose answer is known or can be bounded."""

import random

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import mixing


def test_excess_is_shared_again():
    assert mixing.quotas({"a": 10, "b": 100, "c": 90}, {"a": 2, "b": 1, "c": 1}, 200) == {"a": 30.0, "b": 85.0, "c": 85.0}
    assert mixing.quotas({"a": 0}, {"a": 1}, 0) == {"a": 0.0}


def test_flow_prefers_first_uses():
    # both sources can use the shared pattern, but only b has another one
    used = mixing.route({("a", "b"): 10, ("b",): 10}, {"a": 10, "b": 10})
    assert used == {("a", "b"): 10, ("b",): 10}
    used = mixing.route({("a",): 10, ("b",): 100}, {"a": 25, "b": 40})
    assert used == {("a",): 25, ("b",): 40}


def test_flow_moves_words_already_sent():
    used = mixing.route({("a", "b"): 10, ("a", "c"): 10, ("b", "c"): 10}, {"a": 15, "b": 5, "c": 10})
    assert sum(used.values()) == pytest.approx(30) and max(used.values()) == pytest.approx(10)


def weights(names):
    return [1 + i % 3 for i in range(len(names))]


def test_mix_comes_near_targets(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["hot", "hot", "b", "c", None]), "w " * min(3000, int(rnd.paretovariate(0.9) * 5)), 1) for i in range(3000)]
    rows += [(3000, "b", None, 1), (3001, "b", "", 1), (3002, "tiny", "one two", 1), (None, "c", "no id", 1), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mixing.mix(docs, F.array("source"), weights).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        x = by.setdefault(r["sources"][0], [0, 0, r["source_size"], r["target"]])
        x[0] += r["size"]
        x[1] += r["size"] * r["copies"]
    total = sum(x[0] for x in by.values())
    names = sorted(by, key=lambda s: (s is None, s or ""))
    want = mixing.quotas({s: by[s][0] for s in by}, dict(zip(names, weights(names))), total)
    for s, (size, taken, said, target) in by.items():
        assert size == said and target == pytest.approx(want[s]) and abs(taken - target) <= max(0.01 * target, 2)
    again = mixing.mix(docs.repartition(5), F.array("source"), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    mixed = mixing.mixed_documents(docs.filter("doc_id > 0"), F.array("source"), weights)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix(docs, F.array("source"), weights).count() == 0
