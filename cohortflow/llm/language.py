"""Language of every word by a linear-chain conditional random field.

A word's features are its affixes, character n-grams and whole form.  Their weights and the
transitions between languages are learned together by maximum likelihood, on sequences
spliced from short stretches of texts in different languages, so a change of language inside
a text is possible but has its price.  The forward-backward algorithm gives each word's
probabilities in the light of its neighbours; a text's language is that of most of its words.

The chain runs over whole texts.  All texts of a batch form one long chain with independent
links between texts; it is cut into equal stretches whose transfer matrices are multiplied
side by side, then the stretches are joined in order.  This is exact, and very long texts
take no longer than many short ones.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import WordCache, in_batches, seeded_sample

UNKNOWN = "und"
#: Longer runs of letters, as in scripts without blanks, are read in pieces of this length.
WORD = re.compile(r"[^\W\d_]{1,20}")
BUCKETS = 1 << 15
#: Labelled texts that the field is fitted on, if there are more, chosen by a hash of their id.
SAMPLE = 6_000
#: Texts of a rare language that are taken beyond its share of the sample, if it has them.
LEAST = 100
STRETCH = 24


def words_of(text: str) -> list[str]:
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


#: Affixes and n-grams recur in many words, whole words don't.
common_bucket = lru_cache(1 << 16)(bucket)


def features(word: str) -> list[int]:
    """Hashed affixes of up to three letters, n-grams of two and three, and the word itself."""
    w = f"<{word}>"
    found = ["p" + w[1:2], "p" + w[1:3], "p" + w[1:4], "s" + w[-2:-1], "s" + w[-3:-1], "s" + w[-4:-1]]
    found += [w[i: i + n] for n in (2, 3) for i in range(len(w) - n + 1)]
    return [bucket("=" + word), *map(common_bucket, found)]


def word_scores(weights: np.ndarray, words: list[str]) -> np.ndarray:
    """The mean weight of a word's features, for each language."""
    found = [features(w) for w in words]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
    return np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes, axis=0) / np.sqrt(sizes)[:, None]


def marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probabilities of each word's languages in texts laid end to end; ``first`` marks their first words."""
    ahead, behind, _ = forward_backward(scores, transitions, first)
    p = ahead * behind
    return p / p.sum(axis=1, keepdims=True)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's forward and backward weights and its own, up to a factor for each word."""
    n, k = scores.shape
    size = max(1, int(np.sqrt(n)))
    blocks = -(-n // size)
    emit = np.ones((blocks * size, k))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    emit = emit.reshape(blocks, size, k)
    start = np.ones(blocks * size, bool)
    start[:n] = first
    start = start.reshape(blocks, size)
    step = np.exp(transitions - transitions.max())
    free = np.ones((k, k))

    def transfer(i: int) -> np.ndarray:
        return np.where(start[:, i, None, None], free, step) * emit[:, i, None, :]

    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for i in range(size):
        whole = whole @ transfer(i)
        whole = whole / whole.max(axis=(1, 2), keepdims=True)
    ahead, behind = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        v = ahead[b - 1] @ whole[b - 1]
        ahead[b] = v / v.sum()
        v = whole[-b] @ behind[-b]
        behind[-b - 1] = v / v.sum()
    forward, backward = np.empty((blocks, size, k)), np.empty((blocks, size, k))
    for i in range(size):
        ahead = np.einsum("bi,bij->bj", ahead, transfer(i))
        ahead /= ahead.sum(axis=1, keepdims=True)
        forward[:, i] = ahead
    for i in reversed(range(size)):
        backward[:, i] = behind
        behind = np.einsum("bij,bj->bi", transfer(i), behind)
        behind /= behind.sum(axis=1, keepdims=True)
    return tuple(x.reshape(-1, k)[:n] for x in (forward, backward, emit))


@dataclass
class Field:
    """A fitted field: languages, feature weights and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit_field(stretches: list[tuple[list[str], int]], languages: list[str], passes: int = 40, seed: int = 7) -> Field:
    """Maximum likelihood with a small squared penalty, by Adam over all spliced sequences.

    ``stretches`` are (words, language) from single texts.  Each sequence joins two.
    """
    rng, k = np.random.default_rng(seed), len(languages)
    order = rng.permutation(len(stretches))
    words = [w for i in order for w in stretches[i][0]]
    sizes = np.array([len(stretches[i][0]) for i in order])
    gold = np.repeat([stretches[i][1] for i in order], sizes)
    first = np.zeros(len(words), bool)
    first[(np.cumsum(sizes) - sizes)[::2]] = True
    vocabulary, at = np.unique(np.array(words, dtype=object), return_inverse=True)
    found = [features(w) for w in vocabulary]
    length = np.fromiter(map(len, found), np.int64, len(found))
    flat, cuts = np.concatenate(found), np.cumsum(length) - length
    scale = 1 / np.sqrt(length)[:, None]
    goal = np.eye(k)[gold]
    inner = np.flatnonzero(~first)
    pairs = np.zeros((k, k))
    np.add.at(pairs, (gold[inner - 1], gold[inner]), 1)
    params = [np.zeros((BUCKETS, k)), np.zeros((k, k))]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, passes + 1):
        weights, transitions = params
        scores = (np.add.reduceat(weights[flat], cuts, axis=0) * scale)[at]
        ahead, behind, own = forward_backward(scores, transitions, first)
        p = ahead * behind
        p /= p.sum(axis=1, keepdims=True)
        # probabilities of each pair of neighbouring labels
        joint = ahead[inner - 1][:, :, None] * np.exp(transitions) * (own * behind)[inner][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        by_word = np.stack([np.bincount(at, (goal - p)[:, j], len(vocabulary)) for j in range(k)], axis=1) * scale
        spread = np.repeat(by_word, length, axis=0)
        slopes = [np.stack([np.bincount(flat, spread[:, j], BUCKETS) for j in range(k)], axis=1) - 0.05 * weights,
                  pairs - joint.sum(axis=0) - 0.05 * transitions]
        for i, g in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            params[i] = params[i] + 0.1 * (mean[i] / (1 - 0.9 ** t)) / (np.sqrt(square[i] / (1 - 0.99 ** t)) + 1e-8)
    return Field(languages, *params)


def learn(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang", id_col: str = "doc_id",
          sample: int = SAMPLE) -> Field:
    """Fit the field on texts that meet ``usable`` and have a language.

    About ``sample`` texts are used, and LEAST or all of each language that has fewer among them.
    """
    def cut(batches):
        for batch in batches:
            for t, name, i in zip(batch["_text"], batch["_lang"], batch["_id"]):
                words = words_of(t)
                at = zlib.crc32(str(i).encode()) % max(1, len(words) - STRETCH)
                if words:
                    yield pd.DataFrame({"words": [words[at: at + STRETCH]], "lang": [name], "at": [i]})

    known = (docs.filter(usable & F.col(text).isNotNull() & F.col(lang).isNotNull())
             .select(F.col(text).alias("_text"), F.col(lang).alias("_lang"), F.col(id_col).alias("_id")))
    rows = (seeded_sample(known, "_id", sample, "_lang", LEAST)
            .mapInPandas(cut, "words array<string>, lang string, at long").toPandas())
    rows = rows.assign(key=rows["words"].map(" ".join)).sort_values(["at", "key"])
    languages = sorted(rows["lang"].unique())
    if not languages:
        return Field([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    return fit_field([(list(w), languages.index(x)) for w, x in zip(rows["words"], rows["lang"])], languages)


def predict_language(docs: DataFrame, field: Field, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row; ``score`` is the mean probability of the language over the words.

    Texts that are NULL or hold no letter, and all texts if nothing was learned, get
    ``und`` with score 0.  Repeated rows and NULL ids are kept.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        cache = WordCache(lambda words: word_scores(field.weights, words))
        for batch in batches:
            at = 0
            for texts in in_batches(batch["_text"]):
                words = [words_of(t) if field.languages else [] for t in texts]
                sizes = np.array([len(w) for w in words])
                name, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if sizes.any():
                    rows = cache.rows([w for ws in words for w in ws])
                    some = np.flatnonzero(sizes)
                    starts = (np.cumsum(sizes) - sizes)[some]
                    first = np.zeros(len(rows), bool)
                    first[starts] = True
                    p = np.add.reduceat(marginals(cache.values[rows], field.transitions, first), starts, axis=0)
                    p /= sizes[some][:, None]
                    name[some] = np.array(field.languages, object)[p.argmax(axis=1)]
                    score[some] = np.clip(p.max(axis=1), 0, 1)
                yield pd.DataFrame({"_id": batch["_id"].iloc[at: at + len(texts)].to_numpy(), "lang_pred": name, "score": score})
                at += len(texts)

    return (docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
            .mapInPandas(run, f"_id {kind}, lang_pred string, score double").withColumnRenamed("_id", id_col))
