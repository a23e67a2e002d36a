"""Word-wise work on whole texts inside tasks, with each distinct word worked out once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class WordCache:
    """Remembers one row of numbers for each distinct word a worker has met.

    ``compute`` turns a list of new words into an array with a row for each.  When the cache
    exceeds ``limit`` words, the less used half is forgotten, which bounds its memory.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.index: dict[str, int] = {}
        self.values: np.ndarray | None = None
        self.uses = np.zeros(0, np.int64)

    def shrink(self, size: int) -> None:
        """Forget all but the ``size`` most used words."""
        known = len(self.index)
        keep = np.sort(np.argsort(-self.uses[:known], kind="stable")[:size])
        words = list(self.index)
        self.index = {words[k]: i for i, k in enumerate(keep.tolist())}
        self.values, self.uses = self.values[keep], self.uses[keep]

    def rows(self, words: list[str]) -> np.ndarray:
        """Positions of ``words`` in ``values``, which holds them all after this call."""
        new = list(set(words).difference(self.index))
        if new and len(self.index) > self.limit // 2 and len(self.index) + len(new) > self.limit:
            self.shrink(self.limit // 2)
            new = list(set(words).difference(self.index))
        if new:
            found, known = self.compute(new), len(self.index)
            if self.values is None or known + len(new) > len(self.values):
                grown = np.zeros((known + 2 * len(new), *found.shape[1:]), found.dtype)
                if known:
                    grown[:known] = self.values[:known]
                self.values = grown
                self.uses = np.concatenate([self.uses[:known], np.zeros(len(grown) - known, np.int64)])
            self.values[known: known + len(new)] = found
            self.index.update(zip(new, range(known, known + len(new))))
        rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        self.uses += np.bincount(rows, minlength=len(self.uses))
        return rows

    def look_up(self, words: list[str]) -> np.ndarray:
        """The row of numbers of each word."""
        rows = self.rows(words)
        return self.values[rows]

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """``rows`` for a column of words, of which only the distinct ones become Python strings."""
        coded = words.dictionary_encode()
        if not len(coded.dictionary):
            return np.zeros(0, np.int64)
        rows, at = self.rows(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        self.uses[rows] += np.bincount(at, minlength=len(rows)) - 1
        return rows[at]


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if ends.size else 0)


def in_batches(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Lists of whole texts of about ``chars`` characters; NULL becomes the empty text."""
    batch, size = [], 0
    for t in texts:
        batch.append(t or "")
        size += len(batch[-1])
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def text_slices(batch: pa.RecordBatch, text: str, size: int = 24_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose texts have about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        if a < b:
            yield batch.slice(a, b - a)


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column with the bytes of each run of ``values``, which end at ``ends``."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def seeded_sample(rows: DataFrame, id_col: str, size: int, by: str | None = None, least: int = 0) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by the hash of their id.

    Each value of ``by``, which must be few, gets about ``least`` rows of these or more, as far as it has them.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(by or F.lit("all")).count().collect()}
    even = size / max(1, sum(counts.values()))
    shares = {value: min(1.0, max(even, least / n)) for value, n in counts.items()}
    share = F.lit(min(1.0, even))
    if by and (rare := {v: s for v, s in shares.items() if v is not None and s > even}):
        table = F.create_map(*(F.lit(x) for pair in rare.items() for x in pair))
        share = F.coalesce(F.try_element_at(table, F.col(by)), share)
    # the second hash tells apart ids that share a millionth, as very large tables need
    place = F.pmod(F.xxhash64(id_col, F.lit(17)), F.lit(1_000_000)) + F.pmod(F.xxhash64(id_col, F.lit(18)), F.lit(1_000_000)) / 1_000_000
    return rows.filter(place < share * 1_000_000)
