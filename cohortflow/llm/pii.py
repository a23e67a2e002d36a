"""Personal data in texts: certain patterns, and more spans chosen by boosted trees.

E-mail addresses, IP addresses, card and phone numbers that meet a strict pattern and check
are always found.  Wide generators also propose overlapping spans in other spellings, such as
``name (at) host (dot) org`` or phone numbers without a plus sign.  For each kind, gradient
boosted trees weigh a candidate's format and the words around it.  They learn from a bounded
sample of texts in which the certain spans, written in other ways, are the positive examples.  A threshold calibrated
on held-out texts decides which candidates join the result, overlaps going to the likelier one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import in_batches, seeded_sample
from cohortflow.llm.trees import Boosted, fit_boosted

KINDS = ["email", "ip", "card", "phone"]
#: Texts that the trees are fitted on, if there are more, chosen by a hash of their id.
SAMPLE = 40_000
#: Share of held-out candidates above the threshold that must be right.
PRECISION = 0.98
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WIDE_EMAIL = re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8}")
_WIDE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){6,22}")
_CUES = [re.compile(p) for p in (r"@|mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|pay", r"tel|phone|call|mobile|fax")]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans that meet a strict pattern and check, by kind and start; linear in the text's length."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            found.append(("email", start, end))
        else:
            end = max(end, at)
        at = text.find("@", max(at + 1, end))
    for m in _DOTTED.finditer(text):
        if m[0].count(".") < 3:
            continue
        parts = [(m.start() + p.start(), m.start() + p.end()) for p in re.finditer("[0-9]+", m[0])]
        for i in range(0, len(parts) - 3, 4):
            if all(int(text[a:b][-4:]) <= 255 and not text[a:b][:-4].strip("0") for a, b in parts[i: i + 4]):
                found.append(("ip", parts[i][0], parts[i + 3][1]))
    for m in _DIGITS.finditer(text):
        if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Proposed spans of any kind; they may overlap each other and the certain ones."""
    found = {m.span() for m in _WIDE_EMAIL.finditer(text)} if "@" in text or "at)" in text or "at]" in text else set()
    for m in _WIDE_NUMBER.finditer(text):
        found.add(m.span())
        if m[0][0] in "+(":
            found.add((m.start() + 1, m.end()))
    return sorted(found)


def rewritten(kind: str, span: str) -> list[str]:
    """Other spellings of a certain span that no strict pattern accepts; IP addresses have none."""
    if kind == "email":
        name, host = span.split("@")
        return [name + at + host.replace(".", dot) for at, dot in ((" (at) ", " (dot) "), ("(at)", "."), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", " . "))]
    groups = re.findall("[0-9]+", span)
    if kind == "phone":
        return [span[1:], "00" + span[1:], *(sep.join(groups) for sep in " -./")]
    return [sep.join(re.findall("[0-9]{1,4}", "".join(groups))) for sep in "./"] if kind == "card" else []


def clear_of(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether start and end overlap none of the spans."""
    ordered = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))

    def is_clear(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return is_clear


def examples(text: str) -> list[tuple[list[float], str]]:
    """(description, kind) of the spans in a text that the trees can learn from.

    Each certain span is put into its place in another spelling.  Candidates beside the certain
    spans have the kind "", or "?" and a kind if they may well be of it: those with a spelled-out
    at sign, and numbers as long as a phone number near a word that announces one.
    """
    sure, out = certain_spans(text), []
    for k, a, b in sure:
        if forms := rewritten(k, text[a:b]):
            form, before = forms[a % len(forms)], text[max(0, a - 24): a]
            changed, span = before + form + text[b: b + 12], (len(before), len(before) + len(form))
            if span in candidates(changed):
                out.append((describe(changed, *span), k))
    is_clear = clear_of(sure)
    for a, b in candidates(text):
        if is_clear(a, b):
            near = (text[max(0, a - 24): a] + " " + text[b: b + 12]).lower()
            spelled = "at)" in text[a:b] or "at]" in text[a:b]
            called = 8 <= sum(c.isdigit() for c in text[a:b]) <= 15 and _CUES[KINDS.index("phone")].search(near)
            out.append((describe(text, a, b), "?email" if spelled else "?phone" if called else ""))
    return out


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate as numbers; the strict checks themselves are left out."""
    s, before, after = text[start:end], text[max(0, start - 24): start].lower(), text[end: end + 12].lower()
    groups = [len(g) for g in re.findall("[0-9]+", s)] or [0]
    near = before + " " + after
    return [len(s), sum(groups), len(groups), max(groups), groups[0], groups[-1], s.count("."), s.count(" "), s.count("-"),
            s.count("("), s[0] == "+", s.count("@"), sum(c.isalpha() for c in s), before[-1:].isalnum(), after[:1].isalnum(),
            *(c.search(near) is not None for c in _CUES)]


@dataclass
class Detector:
    """The trees and the threshold of each kind."""

    models: dict[str, Boosted]
    thresholds: dict[str, float]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The certain spans, and those that the trees add to them."""
        sure = certain_spans(text)
        is_clear = clear_of(sure)
        open_ = [c for c in candidates(text) if is_clear(*c)]
        if not open_:
            return sure, []
        x = np.array([describe(text, *c) for c in open_], float)
        scored = [(p, k, *c) for k in KINDS for p, c in zip(self.models[k].probability(x), open_) if p >= self.thresholds[k]]
        more: list[Span] = []
        taken: list[tuple[int, int]] = []  # in order; none overlaps another
        for _, k, a, b in sorted(scored, key=lambda s: (-s[0], s[2], s[3], KINDS.index(s[1]))):
            at = bisect_left(taken, (b, 0))
            if not at or taken[at - 1][1] <= a:
                taken.insert(at, (a, b))
                more.append((k, a, b))
        return sure, more


def fit_detector(docs: DataFrame, id_col: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Detector:
    """Fit the trees on a sample of texts; a kind that never occurs in it gets no additions."""
    def learn_from(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([e for t in batch["_text"] for e in examples(t or "")], columns=["x", "kind"])

    some = seeded_sample(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), "_id", sample)
    data = some.select("_text").mapInPandas(learn_from, "x array<double>, kind string").toPandas()
    data = data.assign(key=data["x"].map(tuple)).sort_values(["key", "kind"])
    all_x = np.array(data["x"].tolist(), float).reshape(len(data), len(describe(" 0", 1, 2)))
    models, thresholds = {}, {}
    for k in KINDS:
        clear = (data["kind"] != "?" + k).to_numpy()
        x, y = all_x[clear], (data["kind"][clear] == k).to_numpy(float)
        held = np.arange(len(y)) % 4 == 0
        p = fit_boosted(x[~held], y[~held]).probability(x[held]) if len(y) else np.zeros(0)
        order = np.argsort(-p, kind="stable")
        right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
        last = np.append(p[order][1:] != p[order][:-1], True)[: len(order)]
        good = np.flatnonzero(last & (right >= PRECISION))
        # halfway to the next held-out candidate, as all thresholds between the two are as precise
        thresholds[k] = max(0.5, float(np.append(p[order], 0.0)[good[-1]: good[-1] + 2].mean())) if good.size else 2.0
        models[k] = fit_boosted(x, y)
    return Detector(models, thresholds)


def written(spans: list[Span]) -> str:
    """kind:start:end of every span by kind, then start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def find_personal_data(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, counts of certain spans by kind, digest of the certain spans, all spans) of every row.

    Positions count characters, the end being exclusive.  NULL and empty texts have no spans;
    repeated rows and NULL ids are kept, and other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in in_batches(batch["_text"]):
                rows = []
                for t in texts:
                    sure, more = detector.spans(t)
                    rows.append([*(sum(s[0] == k for s in sure) for k in KINDS),
                                 hashlib.sha256(written(sure).encode()).hexdigest(), written(sure + more)])
                out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
                out.insert(0, "_id", batch["_id"].iloc[at: at + len(texts)].to_numpy())
                yield out
                at += len(texts)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return (docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
            .mapInPandas(run, f"_id {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("_id", id_col))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets."""
    out, at = [], 0
    for k, a, b in sorted(spans, key=lambda s: s[1:]):
        if a >= at:
            out += [text[at:a], f"[{k}]"]
        at = max(at, b)
    return "".join(out) + text[at:]
