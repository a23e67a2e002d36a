"""Planted benchmark items, whole and reworded, among ordinary texts."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortflow.llm import decontamination
from cohortflow.llm.text import WordCache


def test_common_subsequence():
    rnd = random.Random(1)
    for _ in range(200):
        a, b = rnd.choices("abc", k=rnd.randrange(9)), rnd.choices("abc", k=rnd.randrange(9))
        t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                t[i + 1][j + 1] = t[i][j] + 1 if x == y else max(t[i][j + 1], t[i + 1][j])
        assert decontamination.common_subsequence(np.array([ord(c) for c in a]), np.array([ord(c) for c in b])) == t[-1][-1]


def test_planted_items_are_found(spark):
    rnd = random.Random(7)
    vocabulary = ["the", "of", "and"] * 60 + ["w%d" % i for i in range(3000)]
    words = lambda n: rnd.choices(vocabulary, k=n)
    items = [words(rnd.choice([12, 30, 60])) for _ in range(20)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, "the of")], "item_id long, text string")
    rows, want = [], set()
    for i in range(300):
        w = words(rnd.randint(1, 400))
        if i % 10 == 0:
            item = i // 10 % 20
            passage = list(items[item])
            if i % 20 == 0:  # reworded: some words replaced, the end kept
                for k in rnd.sample(range(len(passage) * 2 // 3), len(passage) // 8):
                    passage[k] = "other"
            at = rnd.randrange(len(w) + 1)
            w = w[:at] + [" ".join(passage).upper() + "!"] + w[at:]
            want.add((i, item))
        rows.append((i, " ".join(w), 1))
    rows += [(1000, None, 1), (1001, "", 1), (1002, "... - !", 1), (1003, "w1 " * 40000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == want
    assert decontamination.without_leaks(docs, bench).count() == len(rows) - len(want)
    assert decontamination.find_leaks(docs, bench.filter("item_id > 90")).count() == 0
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


def test_every_copy_is_found_however_many_items_there_are(spark):
    rnd = random.Random(3)
    words = lambda n: ["w%d" % rnd.randrange(20000) for _ in range(n)]
    items = [" ".join(words(30)) for _ in range(2000)]
    texts = [" ".join(words(60) + ([items[i * 13]] if i % 2 else []) + words(60)) for i in range(150)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if item in t}
    assert len(want) == 75 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_excerpts_are_found_and_repeated_rows_reported_again(spark):
    rnd = random.Random(9)
    words = lambda n: ["w%d" % rnd.randrange(20000) for _ in range(n)]
    items = [words(24), words(59)]
    texts = [words(80) + items[0][3:19] + words(80), words(50) + items[1][:40] + words(9), words(50) + items[1][:12] + words(50)] + [words(90) for _ in range(100)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in [*enumerate(texts), (0, texts[0])]], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, bench).collect()) == [(0, 0), (0, 0), (1, 1)]


def test_the_space_is_learned_from_all_texts(spark):
    rnd = random.Random(5)
    texts = [" ".join("w%d" % rnd.randrange(500) for _ in range(rnd.randrange(100))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = np.linspace(1, 2, decontamination.TERMS)
    start = np.random.default_rng(1).standard_normal((decontamination.TERMS, 20), np.float32)
    want = np.zeros(start.shape)
    for words in map(decontamination.word_ids, texts):
        for i in range(0, len(words), decontamination.PASSAGE):
            terms, times = np.unique(words[i: i + decontamination.PASSAGE] % decontamination.TERMS, return_counts=True)
            row = times * idf[terms] / np.linalg.norm(times * idf[terms])
            want[terms] += np.outer(row, row @ start[terms])
    got = decontamination.corpus_image(decontamination.split_words(docs), start, idf)
    assert np.abs(got - want).max() < 1e-3 * np.abs(want).max()


def test_texts_are_dropped_by_a_space_of_all_of_them(spark, monkeypatch):
    rnd = random.Random(6)
    words = lambda n: " ".join("w%d" % rnd.randrange(5000) for _ in range(n))
    item, learned = words(30), []
    docs = spark.createDataFrame([(i, words(30) + (" " + item if i % 500 == 0 else "")) for i in range(2500)], "doc_id long, text string")
    build = decontamination.latent_space
    monkeypatch.setattr(decontamination, "latent_space", lambda corpus, *rest: learned.append((corpus, *rest[1:3])) or build(corpus, *rest))
    kept = decontamination.without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r[0] for r in kept.select("doc_id").collect()} == {i for i in range(2500) if i % 500}
    # passages have length one, so each adds one to the sum of squares, which random directions estimate
    (corpus, start, _), = learned
    few = slice(decontamination.DIRECTIONS)
    assert 0.9 * 2505 < (corpus[:, few] * start[:, few]).sum() / decontamination.DIRECTIONS < 1.1 * 2505


def test_words_are_split_as_in_items_and_each_distinct_word_once(spark):
    texts = ["Ends in ΟΔΟΣ, İstanbul!\x1cnext\x85line　wide", None, "", " \n ", "... - ! word", "one two one two."] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["_id"]: r["words"] for r in decontamination.split_words(docs).collect()}
    assert {i: np.frombuffer(w, "<u4").tolist() for i, w in got.items()} == {i: decontamination.word_ids(t).tolist() for i, t in enumerate(texts)}
    met = []
    cache = WordCache(lambda words: met.extend(words) or np.array([len(w) for w in words]))
    assert cache.values is None and cache.rows_of(pa.array([], pa.string())).size == 0
    for _ in range(2):
        rows = cache.rows_of(pa.array(["a", "bb", "a", "a"]))
        assert cache.values[rows].tolist() == [1, 2, 1, 1]
    assert sorted(met) == ["a", "bb"] and sorted(cache.uses[:2].tolist()) == [2, 6]


def test_checksums_of_words_worked_out_on_bytes_are_those_of_single_words():
    words = ["Ends", "ΟΔΟΣ,", "--", "", "_a_", "'it's'", "É", "×É×", "÷", "«Été»", "ÀÉÞßÿ!", "x" * 70, "-" * 80 + "b" + "-" * 90,
             "3.14", "a_b", "日本。", "ª", "straße", "É.", "\x00a", "Ã", "Ã·", "e×", ""]
    met = []
    cache = WordCache(lambda found: met.extend(found) or decontamination._ids([w.lower() for w in found]))
    for size in (3, 100):
        for column in (pa.array(words), pa.array(words).slice(5, 9), pa.array(["", ""]), pa.array([], pa.string())):
            got = decontamination.word_checksums(column, cache, size).tolist()
            assert got == [*decontamination._ids([w.lower() for w in column.to_pylist()])]
    assert not {"Ends", "É", "ÀÉÞßÿ!", "'it's'"} & set(met)  # ordinary words never become Python strings


def test_memory_of_document_counts_does_not_grow_with_the_number_of_short_texts(spark):
    texts = spark.range(0, 300_000, 1, 1).selectExpr("id as _id", "if(id % 100 = 0, X'0500000005000000', X'') as words")
    tracemalloc.start()
    total = np.zeros(decontamination.TERMS + 1, np.int64)
    total[[5, -1]] = 3_000, 300_000
    assert (decontamination.document_counts(texts) == total).all()
    short = [b"\5\0\0\0"] * 20_000
    tracemalloc.reset_peak()
    decontamination.add_document_counts(pd.Series(short), total)
    assert total[5] == 23_000 and tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
