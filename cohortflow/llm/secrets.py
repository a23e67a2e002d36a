"""Find leaked secrets in texts, with a random forest that removes false alarms.

Every long run of key-like characters with a digit or both cases is a candidate, and so is any
shorter value that a name like "password" introduces.  The forest judges its length, how often
it changes between kinds of characters, how much of it consists of words that the corpus uses,
whether it looks like a path or host, and the words beside it.  It is trained from findings
that somebody labelled as real or false.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import in_batches
from cohortflow.llm.trees import Forest, fit_forest

#: Labelled findings that the forest is fitted on at most, taken in a seeded order.
SAMPLE = 20_000
#: Words in the dictionary at most: those that occur in the most texts.
DICTIONARY = 50_000
CONTEXT = 32
_CANDIDATE = re.compile(r"[A-Za-z0-9+/=_.~-]{16,}")
_VALUE = re.compile(r"[:=][ \t]*[\"']?([^\s\"',;<>]{6,})")
_NAME = re.compile(r"(?:passw|passphrase|pwd|secret|token|key)[\w-]*[\"']?[ \t]*$", re.IGNORECASE)
_WORD = re.compile(r"[a-z]{4,16}")
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
_KINDS = str.maketrans({c: k for k, group in {"d": "0123456789", "u": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "l": "abcdefghijklmnopqrstuvwxyz",
                                              "s": "+/=_.~-"}.items() for c in group})
_CUES = [re.compile(p) for p in (r"key|token|secret|passw|pwd|auth|credential", r"[=:]\s*[\"']?$", r"[\"']$",
                                 r"sha|md5|hash|commit|digest|checksum|etag|uuid", r"example|sample|dummy|test|your|placeholder", r"://|@|www")]


@dataclass
class Detector:
    """A fitted forest and the dictionary that it measures candidates against."""

    forest: Forest
    words: frozenset[str]


def corpus_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY) -> frozenset[str]:
    """The words of four letters or more that occur in the most texts, at least in two; all texts are counted."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch["_text"].dropna():
                seen.update(set(_WORD.findall(t.lower())))
                if len(seen) > 500_000:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    rows = (docs.select(F.col(text).alias("_text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1").orderBy(F.desc("n"), "word").limit(size))
    return frozenset(r["word"] for r in rows.collect())


def coverage(candidate: str, words: Collection[str]) -> float:
    """Share of the characters that belong to dictionary words, taking the longest at each place."""
    low, at, held = candidate.lower(), 0, 0
    while at < len(low) - 3:
        size = next((n for n in range(min(16, len(low) - at), 3, -1) if low[at: at + n] in words), 0)
        held += size
        at += size or 1
    return held / len(low)


def describe(candidate: str, before: str, after: str, words: Collection[str] = ()) -> list[float]:
    """Numbers for one finding; ``before`` and ``after`` are the characters beside it."""
    kinds, n = candidate.translate(_KINDS), len(candidate)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    _, counts = np.unique(list(candidate), return_counts=True)
    share = counts / n
    near = before.lower()
    return [min(n, 500), changes / n, *(kinds.count(k) / n for k in "duls"), float(-(share * np.log2(share)).sum()),
            coverage(candidate, words), candidate.count("/"), candidate.count("."),
            all(c in "0123456789abcdefABCDEF" for c in candidate), after[:1] in "\"'",
            *(c.search(near) is not None for c in _CUES), _CUES[4].search(candidate.lower()) is not None]


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of named values and of long mixed runs outside them, in order."""
    found = [m.span(1) for m in _VALUE.finditer(text) if _NAME.search(text, max(0, m.start() - CONTEXT), m.start())]
    named, at = len(found), 0
    for m in _CANDIDATE.finditer(text):
        while at < named and found[at][1] <= m.start():
            at += 1
        if (at == named or found[at][0] >= m.end()) and _MIXED.search(m[0]):
            found.append(m.span())
    return sorted(found)


def train(findings: DataFrame, words: frozenset[str] = frozenset(), sample: int = SAMPLE) -> Detector:
    """Fit the forest on rows of (before, candidate, after, is_secret); incomplete rows are left out.

    Without any finding the forest rejects every candidate.
    """
    rows = (findings.select("before", "candidate", "after", "is_secret").na.drop().filter("candidate != ''")
            .orderBy(F.xxhash64("before", "candidate", "after"), "candidate").limit(sample).toPandas())
    x = np.array([describe(r.candidate, r.before[-CONTEXT:], r.after[:CONTEXT], words) for r in rows.itertuples()], float)
    return Detector(fit_forest(x, rows["is_secret"].to_numpy(bool)), words)


def scan(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """(id, start, end, score) of every candidate that the forest takes for a secret.

    Positions count characters, the end being exclusive.  The secrets themselves are not
    returned.  NULL and empty texts have none, and repeated rows are reported as often as they occur.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, at = batch["_id"].to_numpy(), 0
            for texts in in_batches(batch["_text"]):
                found = [(at + i, a, b) for i, t in enumerate(texts) for a, b in candidates(t)]
                if found:
                    x = np.array([describe(texts[i - at][a:b], texts[i - at][max(0, a - CONTEXT): a], texts[i - at][b: b + CONTEXT], detector.words)
                                  for i, a, b in found], float)
                    p, (row, start, end) = detector.forest.probability(x), np.array(found).T
                    keep = p >= threshold
                    yield pd.DataFrame({"_id": ids[row[keep]], "start": start[keep], "end": end[keep], "score": p[keep]})
                at += len(texts)

    return (docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
            .mapInPandas(run, f"_id {kind}, start long, end long, score double").withColumnRenamed("_id", id_col))
