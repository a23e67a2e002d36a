"""Marginals against a plain forward-backward, and accuracy on held-out and mixed texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from cohortflow.llm import language


def test_marginals_match_plain_chain():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(57, 3)) * 3, rng.normal(size=(3, 3))
    first = np.zeros(57, bool)
    first[[0, 1, 20, 56]] = True
    got = language.marginals(scores, transitions, first)
    cuts = [*np.flatnonzero(first), 57]
    for a, b in zip(cuts, cuts[1:]):
        e, t = np.exp(scores[a:b]), np.exp(transitions)
        f, g = [e[0]], [np.ones(3)]
        for x in e[1:]:
            f.append(f[-1] @ t * x)
        for x in e[:0:-1]:
            g.append(t @ (x * g[-1]))
        p = np.array(f) * np.array(g[::-1])
        assert np.allclose(got[a:b], p / p.sum(axis=1, keepdims=True))


def test_held_out_texts_and_switches(spark):
    rnd = random.Random(6)
    parts = {"aa": ["the", "ing", "ly", "wh", "or"], "bb": ["sch", "ung", "ein", "ö", "pf"], "cc": ["eau", "que", "é", "ou", "ment"]}

    def text(lang, n):
        return " ".join("".join(rnd.choices(parts[lang], k=rnd.randint(1, 4))) for _ in range(n))

    rows = [(i, text(lang, rnd.randint(3, 200)), lang) for i in range(600) for lang in [rnd.choice(list(parts))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.learn(docs, F.col("doc_id") < 400)
    odd = [(-1, None, None), (-2, "12 ² _ !", None), (None, "the who", None), (-3, "scheinung " * 30000, None)]
    got = language.predict_language(docs.filter("doc_id >= 400").union(spark.createDataFrame(odd, docs.schema)), field).collect()
    by = {r["doc_id"]: r for r in got}
    assert len(got) == 204 and by[-1]["lang_pred"] == by[-2]["lang_pred"] == "und" and by[-3]["lang_pred"] == "bb"
    assert np.mean([by[i]["lang_pred"] == lang for i, _, lang in rows[400:]]) > 0.98
    words = language.words_of(text("aa", 30) + " " + text("cc", 30))
    first = np.zeros(60, bool)
    first[0] = True
    p = language.marginals(language.word_scores(field.weights, words), field.transitions, first)
    assert np.mean(p.argmax(axis=1) == [0] * 30 + [2] * 30) > 0.9


def test_nothing_learned_gives_und(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    got = language.predict_language(docs, language.learn(docs, F.lit(True))).collect()
    assert [(r["lang_pred"], r["score"]) for r in got] == [("und", 0.0)]


def test_rare_languages_and_whole_long_words(spark):
    rnd = random.Random(8)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}

    def text(lang, n=30):
        return " ".join("".join(rnd.choices(letters[lang], k=6)) for _ in range(n))

    rows = [(i, text(lang), lang) for i in range(3000) for lang in ["cc" if i % 600 == 7 else "aa" if i % 2 else "bb"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.learn(docs, F.lit(True), sample=200)
    assert field.languages == ["aa", "bb", "cc"]
    # a word without blanks whose beginning is in another language than the rest
    odd = spark.createDataFrame([(1, text("cc")), (2, "a" * 45 + text("bb", 100).replace(" ", ""))], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(odd, field).collect()}
    assert got == {1: "cc", 2: "bb"}
