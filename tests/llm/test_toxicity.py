"""The chain on invented texts with planted words; held-out texts must be told apart."""

import random

import numpy as np
from pyspark.sql import functions as F

from cohortflow.llm import toxicity


def made_up_texts(rnd, n):
    """Words made up for the test; 'zorg' and 'blarf' stand for insults."""
    plain = ["w%s" % "".join(rnd.choices("abcdefgh", k=3)) for _ in range(300)]
    rows = []
    for i in range(n):
        words, toxic, junk = rnd.choices(plain, k=rnd.randint(5, 400)), rnd.random() < 0.2, rnd.random() < 0.2
        if toxic:
            words[rnd.randrange(len(words))] = rnd.choice(["Zorg!", "blarf"])
        if junk:
            words[:2] = ["buy", "now"]
        rows.append((i, " ".join(words), int(toxic), int(junk)))
    return rows


def test_chain_finds_planted_words(spark):
    rows = made_up_texts(random.Random(5), 1500)
    train = spark.createDataFrame([r[:2] for r in rows[:1000]], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows[:1000]], "doc_id long, toxic int, junk int")
    chain = toxicity.fit_chain(train, labels, {"junk": F.col("junk") == 1, "toxic": F.col("toxic") == 1})
    rest = rows[1000:] + [(-1, None, 0, 0), (-2, "", 0, 0), (None, "zorg " * 30000, 1, 0)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rest], "doc_id long, text string, toxic int, junk int, score double")
    got = toxicity.with_toxicity(docs, chain).withColumn("hit", toxicity.is_rejected(chain)).collect()
    assert len(got) == len(rest)
    assert np.mean([r["hit"] == bool(r["toxic"]) for r in got]) > 0.99


def test_nothing_labelled_marks_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    chain = toxicity.fit_chain(docs, labels, {"toxic": F.col("toxic") == 1})
    assert toxicity.with_toxicity(docs, chain).filter(toxicity.is_rejected(chain)).count() == 0
