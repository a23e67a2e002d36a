"""Connected components on graphs whose answer is known."""

import random

from cohortflow.operators import graph
from cohortflow.operators.graph import connected_components, connected_groups


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)]
    random.Random(5).shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)}


def test_random_graph_matches_a_walk(spark):
    rnd = random.Random(11)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    near = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in near:
        seen, todo = {start}, [start]
        while todo:
            todo.extend(x for x in near[todo.pop()] - seen if not seen.add(x))
        assert got.pop(start) == min(seen)
    assert not got


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_keep_nodes_without_a_key(spark):
    rows = [("r1", "x"), ("r2", "x"), ("r2", "y"), ("r3", "y"), ("r4", None)]
    got = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(rows, "node string, key string")).collect()}
    assert got == {"r1": "r1", "r2": "r1", "r3": "r1", "r4": "r4"}


def test_few_links_are_rewritten_without_a_shuffle(spark):
    edges = spark.createDataFrame([(3, 1), (5, 3), (5, 2)], "hi long, lo long").coalesce(1)
    few, many = (graph._hand_over_smaller(graph._hand_over_greater(edges, x), x) for x in (True, False))
    assert "hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in many._jdf.queryExecution().executedPlan().toString()
    assert sorted(few.collect()) == sorted(many.collect())


def test_long_lists_give_the_same_components(spark, monkeypatch):
    links = spark.createDataFrame([(i, i * 7 % 60 + 60 * (i % 3)) for i in range(150)], "a long, b long")
    want = sorted(connected_components(links).collect())
    monkeypatch.setattr(graph, "FEW", 0)
    assert sorted(connected_components(links).collect()) == want
