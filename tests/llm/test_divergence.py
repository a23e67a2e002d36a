"""The audit against its reference SQL, and against sums over every term on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from cohortflow.llm import divergence, jobs

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain_version(rows, min_docs, top):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for lang, source, text in rows]
    rows = [(lang, source, ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]) for lang, source, words in rows]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in rows:
        held[lang].update(set(words))
        counts[lang, source].update(words)
    out = []
    for lang in held:
        terms = [t for t, d in held[lang].items() if d >= min_docs]
        whole = sum((c for (g, _), c in counts.items() if g == lang), Counter())

        def rates(c):
            total = sum(c[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in terms}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: rates(c) for (g, s), c in counts.items() if g == lang}, rates(whole)
        for s in p:
            parts = {"pair": [(-sum(gap(p[s][t], p[o][t]) for t in terms), o) for o in p if o != s],
                     "term": [(-gap(p[s][t], q[t]), t) for t in terms if counts[lang, s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, i, -v, k + 1) for k, (v, i) in enumerate(items) if part == "pair" or k < top]
    return sorted(out)


@pytest.mark.parametrize("limit", [4096, 12])
def test_matches_sums_over_every_term(spark, monkeypatch, limit):
    if limit < 4096:  # blocks are cut into parts
        whole = divergence.compare_in_buckets
        monkeypatch.setattr(divergence, "compare_in_buckets", lambda *a: whole(*a, limit=limit))
        monkeypatch.setattr(divergence, "NUMBERED", 50)
    rnd = random.Random(2)
    vocabulary = ["w" + "".join(rnd.choices("abcdefgh", k=3)) for _ in range(150)] + ["É", "日本", "Ωx", "it's", "THE"]
    rows = [(rnd.choice(["en", "fr", None]), rnd.choice(["s1", "s2", "É", None, "s/5", "z"]),
             " ".join(rnd.choices(vocabulary, [1 / (1 + i) for i in range(len(vocabulary))], k=rnd.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "no words", None), ("de", "a", "rare"), ("de", "b", ""), ("xx", "only", "x y")] + rows[:3]
    rows += [("en", s, " ".join(f"q{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(k, 150))) for s, k in [("s1", 0), ("s2", 9), ("z", 70), ("z", 3)] * 2]
    docs = spark.createDataFrame([(*r, 1.5, 1) for r in rows], "lang string, source string, text string, value double, term int")
    got = sorted(map(tuple, divergence.audit_sources(docs, min_docs=4, top=5).select(COLUMNS).collect()))
    assert got == plain_version(rows, 4, 5)


def test_long_texts_are_split_between_terms(monkeypatch):
    text = "One two-three  é 日本 ".encode() * 20
    whole = [t for part in divergence.terms_of(text) for t in part]
    monkeypatch.setattr(divergence, "PIECE", 9)
    assert [t for part in divergence.terms_of(text) for t in part] == whole == [t.encode() for t in ["one", "two", "three", "é", "日本"]] * 20
    assert list(divergence.terms_of(b"x" * 50 + b" y"))[-1] == [b"x" * 50, b"y"]


def test_counts_of_a_batch_are_those_of_single_texts(spark, monkeypatch):
    texts = [" One two, one ", "é É\tOne", "", "...", None, "two " * 30, "日本 x"]
    rows = [("en" if i % 3 else "", f"s{i % 2}", t) for i, t in enumerate(texts * 2)]
    batch = pa.RecordBatch.from_pylist([{"lang": g, "source": s, "text": t or ""} for g, s, t in rows])
    n, docs = Counter(), Counter()
    for g, s, t in rows:
        found = [w.decode() for part in divergence.terms_of((t or "").encode()) for w in part]
        n.update((g, s, w) for w in found)
        docs.update((g, s, w) for w in set(found))
    want = sorted((*key, n[key], docs[key]) for key in n)
    for part in (batch, pa.concat_batches([batch.slice(3), batch]).slice(len(batch) - 3)):
        assert sorted(tuple(r.values()) for r in divergence.batch_counts(part).to_pylist()) == want
    assert len(divergence.batch_counts(batch.slice(2, 2))) == 0
    frame = spark.createDataFrame([(g, s, t or "") for g, s, t in rows], "lang string, source string, text string")
    for size in (divergence.SPLIT, 20):  # with the second, some texts are too long to be split at once
        monkeypatch.setattr(divergence, "SPLIT", size)
        assert sorted(map(tuple, divergence.count_terms(frame).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, scale):
    root = str(data_dir / scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    want = con.execute(jobs.reference_sql("source_divergence")).fetchall()
    got = jobs.source_divergence(spark, root).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
