"""Toxicity by a classifier chain: linear models that hand their probabilities on.

The categories are predicted one after the other.  Each model sees which telling words occur
in a text and the probabilities of the categories before it.  In training those come from
folds that did not see the text, so later models learn how far earlier ones can be trusted.
The words are those whose occurrence depends most on a category, by the likelihood-ratio
test, so the length of a text hardly matters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from cohortflow.llm.text import seeded_sample
from cohortflow.session import stage_table

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts that the models are fitted on, if there are more, chosen by a hash of their id.
SAMPLE = 20_000
FEATURES = 400
#: Likelihood ratios below this occur by chance among a vocabulary of millions.
SIGNIFICANT = 30.0
FOLDS = 5
#: Texts whose features are spread out at a time.
SLICE = 2_000


def distinct_words(text: str | None) -> set[str]:
    """The words of a text, and beginnings of five letters that stand for all their endings."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:5] + "-" for w in words if len(w) > 5}


class Features:
    """Rows of word occurrences, kept as bits, and of probabilities, spread out for a slice of rows at a time."""

    def __init__(self, bits: np.ndarray, words: int):
        self.bits, self.words, self.known = bits, words, np.zeros((len(bits), 0))

    @property
    def width(self) -> int:
        return self.words + self.known.shape[1]

    def slices(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(rows), SLICE):
            part = rows[at: at + SLICE]
            yield part, np.column_stack([np.unpackbits(self.bits[part], axis=1, count=self.words), self.known[part]])


def fit_logistic(x: Features, y: np.ndarray, rows: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights fitted on the given rows, the constant last, by Newton's method with a squared penalty."""
    w, ridge = np.zeros(x.width + 1), np.full(x.width + 1, penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        slope, curve = -ridge * w, np.diag(ridge)
        for part, values in x.slices(rows):
            p, values = predict(w, values), np.column_stack([values, np.ones(len(values))])
            slope += values.T @ (y[part] - p)
            curve += (values.T * np.maximum(p * (1 - p), 1e-6)) @ values
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F-score that counts precision twice; above 1 without positives."""
    if not y.any():
        return 2.0
    order = np.argsort(-p, kind="stable")
    hits, taken = np.cumsum(y[order]), np.arange(1, len(y) + 1)
    score = 1.25 * hits / (0.25 * y.sum() + taken)
    last = np.append(p[order][1:] != p[order][:-1], True)  # equal scores are cut together
    at = int(np.argmax(np.where(last, score, -1)))
    below = p[order][at + 1] if at + 1 < len(p) else 0.0
    return float((p[order][at] + below) / 2)


@dataclass
class Chain:
    """A fitted chain: words by position, one weight vector and one threshold a category."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, texts) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words) + len(self.categories)))
        for i, t in enumerate(texts):
            x[i, [self.words[w] for w in distinct_words(t) & self.words.keys()]] = 1
        n = len(self.words)
        for k, w in enumerate(self.weights):
            x[:, n + k] = predict(w, x[:, : n + k])
        return x[:, n:]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_col: str = "doc_id",
              text: str = "text", sample: int = SAMPLE) -> Chain:
    """Fit the chain on texts whose id has labels; ``categories`` are conditions on ``labels``, in order.

    A NULL condition counts as not belonging to the category.  Without any labelled text the
    chain marks nothing.
    """
    @F.pandas_udf(ArrayType(StringType()))
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(distinct_words(t)))

    names = list(categories)
    marked = labels.select(F.col(id_col).alias("_id"), *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"_y{i}")
                                                         for i, c in enumerate(categories.values())))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(seeded_sample(marked, "_id", sample), "_id")
            .withColumn("_words", words_of("_text")).drop("_text"))
    rows = stage_table(rows, "labelled-words")
    ys = [f"_y{i}" for i in range(len(names))]
    total = rows.agg(F.count("*").alias("n"), *(F.sum(y).alias(y) for y in ys)).first()

    def ratio(y: str) -> Column:
        """G-squared of the word's occurrence against the category."""
        n, t = float(total["n"]), float(total[y] or 0)
        cells = [(F.col(y), F.col("n") * t / n), (F.col("n") - F.col(y), F.col("n") * (n - t) / n),
                 (t - F.col(y), (n - F.col("n")) * t / n), (n - F.col("n") - t + F.col(y), (n - F.col("n")) * (n - t) / n)]
        return 2 * sum(F.when((o > 0) & (e > 0), o * F.ln(F.try_divide(o, e))).otherwise(0.0) for o, e in cells)

    words: list[str] = []
    if total["n"]:
        words = [r["w"] for r in (
            rows.withColumn("w", F.explode("_words")).groupBy("w").agg(F.count("*").alias("n"), *(F.sum(y).alias(y) for y in ys))
            .filter("n >= 5").withColumn("g", F.greatest(*(ratio(y) for y in ys), F.lit(0.0)))
            .filter(F.col("g") >= SIGNIFICANT).orderBy(F.desc("g"), "w").limit(FEATURES).collect())]
    index = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("binary")
    def occurring(found: pd.Series) -> pd.Series:
        marks = np.zeros((len(found), len(index)), bool)
        for i, ws in enumerate(found):
            marks[i, [index[w] for w in ws if w in index]] = True
        return pd.Series([m.tobytes() for m in np.packbits(marks, axis=1)])

    data = rows.select("_id", occurring("_words").alias("w"), *ys).toPandas().sort_values("_id")
    x = Features(np.frombuffer(b"".join(data["w"]), np.uint8).reshape(len(data), -1 if len(data) else 0), len(words))
    every = np.arange(len(data))
    weights, thresholds = [], []
    for y in data[ys].to_numpy(np.float64).T:
        out = np.zeros(len(data))
        for k in range(FOLDS):
            held, rest = every[every % FOLDS == k], every[every % FOLDS != k]
            if len(held) and len(rest):
                w = fit_logistic(x, y, rest)
                for part, values in x.slices(held):
                    out[part] = predict(w, values)
        weights.append(fit_logistic(x, y, every) if len(y) else np.append(np.zeros(x.width), -30.0))
        thresholds.append(best_threshold(out, y))
        x.known = np.column_stack([x.known, out])
    return Chain(names, index, weights, thresholds)


def with_toxicity(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``docs`` with ``_toxicity``, the probability of each category.

    NULL and empty texts get the probabilities of no words.  Equal texts get equal ones,
    repeated rows and NULL ids are kept, and so are all columns but one named ``_toxicity``.
    An empty table gives an empty result.
    """
    @F.pandas_udf(ArrayType(DoubleType()))
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.probabilities(list(texts))), dtype=object)

    return docs.withColumn("_toxicity", score(text))


def is_rejected(chain: Chain) -> Column:
    """Whether the last category's probability reaches its threshold."""
    return F.element_at("_toxicity", -1) >= chain.thresholds[-1]
