"""Rearranged texts against a plain version that cuts one text at a time."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortflow.llm import middle


def draw(doc_id):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def plain_version(doc_id, text):
    text, h = text or "", draw(doc_id)
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def odd_texts():
    rnd = random.Random(4)
    pieces = ["word", " ", "é", "日本", "\n", "<", ">", "<P", "S>", "a<", "12", "🙂", "Zz", "\x00", "́"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 40))) for _ in range(600)]
    texts += [None, "", "a", "<", "<P>", "x<S>y", "<M", ">", "a" * 50, "é" * 50, "one two " * 40_000]
    return [(i, t) for i, t in enumerate(texts)] + [(7, "again, other text"), (None, "no id"), (3, texts[3])]


def test_matches_plain_version_and_restores(spark):
    rows = odd_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string")
    back = middle.original_text(F.col("_fim.output"), F.col("_fim.form")).alias("back")
    got = middle.with_middle_last(docs).select("doc_id", "text", "form", "_fim", back).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r["_fim"]) == plain_version(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert {r["_fim"]["form"] for r in got} == {"plain", "psm", "spm"}


def test_stretches_may_end_anywhere(monkeypatch):
    monkeypatch.setattr(middle, "STRETCH", 7)
    monkeypatch.setattr(middle, "SLICE", 100)
    rows = [r for r in odd_texts() if len(r[1] or "") < 1000]
    texts = pa.array([t or "" for _, t in rows])
    draws = np.array([draw(i) for i, _ in rows])
    parts = [middle.rearrange(texts[i:j], draws[i:j], 90, 20) for i, j in middle._slices(texts)]
    assert [tuple(r.values()) for r in pa.concat_arrays(parts).to_pylist()] == [plain_version(*r) for r in rows]
    back = [middle.put_back(p.field("output"), p.field("form")) for p in parts]
    assert pa.concat_arrays(back).to_pylist() == texts.to_pylist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert middle.with_middle_last(docs).count() == 0
