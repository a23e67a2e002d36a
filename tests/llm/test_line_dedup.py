"""Repeated lines against a plain count of all lines, and the perfect hash against its promise."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from cohortflow.llm import jobs, line_dedup, perfect_hash


@pytest.mark.parametrize("n", [0, 1, 2, 64, 5000])
def test_perfect_hash_numbers_every_key(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 2)).astype(np.uint64)
    keys[: n // 2, 0] = 7  # half of the keys differ in the second part only
    numbers = perfect_hash.build(keys[:, 0], keys[:, 1])
    assert sorted(numbers.index(keys[:, 0], keys[:, 1]).tolist()) == list(range(n))
    assert len(numbers.words) * 64 < 4.5 * n + 1000


def plain_version(rows):
    def keys(text):
        return [line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)}) for line in (text or "").split("\n")]

    holders = defaultdict(set)
    for i, text in rows:
        for k in keys(text):
            holders[k].add(-(1 << 63) if i is None else i)
    out = []
    for i, text in rows:
        kept = [line for line, k in zip((text or "").split("\n"), keys(text))
                if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        n = (text or "").count("\n") + 1
        out.append((i, n, n - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("common", [line_dedup.COMMON, 200_000])
def test_matches_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "SHARD_BYTES", 5000)
    rnd = random.Random(6)
    lines = ["line number %d of those shared" % i for i in range(60)] + ["ÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄÄ", "é" * 19, "short", "", "x" * 19, "x" * 20]
    lines += ["  \t" + line.upper() + " \r" for line in lines[:20]]
    rows = [(i, "\n".join(rnd.choices(lines, [1 / (1 + k) for k in range(len(lines))], k=rnd.randint(0, 8)))) for i in range(120)]
    rows += [(-5, None), (200, ""), (None, lines[0] + "\n" + lines[59]), (None, lines[59]), (201, (lines[1] + "\n") * 20_000), rows[3], (3, lines[2])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, shard string").repartition(5)
    got = line_dedup.without_repeated_lines(docs, common=common).select("doc_id", "_lines.n", "_lines.dropped", "_lines.text").collect()
    assert sorted(map(tuple, got), key=repr) == plain_version(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale):
    root = str(data_dir / scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    want = con.execute(jobs.reference_sql("repeated_lines")).fetchall()
    assert sorted(map(tuple, jobs.repeated_lines(spark, root).collect())) == sorted(want)


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
