"""Fill-in-the-middle texts: cut each text in three and move the middle to the end.

A batch of texts is one run of bytes.  Two cuts a text split it into prefix, middle and
suffix, and every piece has one displacement: how far its bytes move in the output.  The
differences between neighbouring displacements are written where pieces begin, their running
sum gives the displacement of every byte, and one scatter builds all outputs.  Reading the
same places back (a gather) restores the texts.  Displacements are worked out for a bounded
stretch of bytes at a time, so a very long text needs little more memory than itself.

Texts are cut between units: a run of ASCII letters, or any other single character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Share of texts, in percent, that are rearranged, and share of these with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes whose displacements are held at a time, and bytes of texts built at a time.
STRETCH, SLICE = 1 << 20, 1 << 23
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the ends of each, a leading zero included."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[ends[0]: ends[-1]], ends - ends[0]


def _texts_of(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(ends, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, buffers).cast(pa.string())


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about SLICE bytes."""
    ends = _bytes_of(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE, "right")) - 1)
        yield at, to
        at = to


def _counts(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks are set between each edge and the next."""
    before = np.add.reduceat(np.append(marks, False), edges, dtype=np.int64)[:-1]
    return np.where(edges[1:] > edges[:-1], before, 0)


def _places(marks: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the marks of the given ascending ranks are; the end for ranks beyond the last mark."""
    found, seen = np.full(len(ranks), len(marks), np.int64), 0
    for a in range(0, len(marks), STRETCH):
        at = np.flatnonzero(marks[a: a + STRETCH])
        lo, hi = np.searchsorted(ranks, [seen, seen + len(at)])
        found[lo:hi] = a + at[ranks[lo:hi] - seen]
        seen += len(at)
    return found


def _markers(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where any of the three markers begins within a text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], list(b"PSM"))]
    return at[at + 3 <= ends[np.searchsorted(ends, at, "right")]]


def _layout(sizes: np.ndarray, form: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces of the given sizes (prefix, middle, suffix): their places in the output, those of
    the three markers, and the ends of the outputs."""
    prefix, middle, suffix = sizes.T
    moved = form != PLAIN
    out = np.concatenate([[0], np.cumsum(np.diff(ends) + 9 * moved)])
    first = out[:-1]
    p = np.where(form == SPM, first + 3 + suffix, first)
    s = np.where(form == SPM, first, first + 3 + prefix)
    m = first + 6 + prefix + suffix
    pieces = np.where(moved, [p + 3, m + 3, s + 3], [first, first + prefix, first + prefix + middle]).T
    return pieces, np.stack([p, s, m], axis=1)[moved], out


def _targets(starts: np.ndarray, places: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of bytes: where it begins, and the place of every byte in the output."""
    shifts = (places - starts).ravel()
    starts, jumps, shift = starts.ravel(), np.diff(shifts, prepend=0), 0
    for a in range(0, length, STRETCH):
        b = min(length, a + STRETCH)
        lo, hi = np.searchsorted(starts, [a, b])
        steps = np.ones(b - a, np.int64)
        steps[0] = a + shift
        np.add.at(steps, starts[lo:hi] - a, jumps[lo:hi])
        yield a, np.cumsum(steps, out=steps)
        shift += int(jumps[lo:hi].sum())


def rearrange(texts: pa.Array, draws: np.ndarray, rearranged: int, suffix_first: int) -> pa.Array:
    """Forms, outputs and piece lengths of texts; ``draws`` has four random integers for each."""
    data, ends = _bytes_of(texts)
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    character = (data & 0xC0) != 0x80
    unit = character & ~letter
    unit[0:1] = True
    unit[1:] |= letter[1:] & ~letter[:-1]
    unit[ends[:-1][np.diff(ends) > 0]] = True
    n = _counts(unit, ends)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1) + (np.cumsum(n) - n)[:, None]
    cuts = _places(unit, cuts.ravel()).reshape(-1, 2)
    form = np.where(draws[:, 3] % 100 < suffix_first, SPM, PSM)
    form[(n == 0) | (draws[:, 2] % 100 >= rearranged)] = PLAIN
    form[np.searchsorted(ends, _markers(data, ends), "right") - 1] = PLAIN
    starts = np.column_stack([ends[:-1], cuts])
    places, marks, out_ends = _layout(np.diff(np.column_stack([starts, ends[1:]])), form, ends)
    out = np.empty(out_ends[-1], np.uint8)
    for a, to in _targets(starts, places, len(data)):
        out[to] = data[a: a + len(to)]
    for at, marker in zip(marks.T, (PREFIX, SUFFIX, MIDDLE)):
        out[at[:, None] + np.arange(3)] = np.frombuffer(marker, np.uint8)
    chars = _counts(character, np.append(starts.ravel(), len(data))).reshape(-1, 3)
    plain = form == PLAIN
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(FORMS[form].tolist(), pa.string()), _texts_of(out, out_ends),
         pa.array(chars[:, 0], mask=plain), pa.array(chars[:, 1], mask=plain)],
        names=["n", "form", "output", "prefix_chars", "middle_chars"])


def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that the outputs were built from."""
    data, out_ends = _bytes_of(outputs)
    form = np.array([FORMS.tolist().index(f) for f in forms.to_pylist()], np.int64)
    moved = form != PLAIN
    at = _markers(data, out_ends)
    at = at[moved[np.searchsorted(out_ends, at, "right") - 1]]
    if len(at) != 3 * moved.sum():
        raise ValueError("an output doesn't hold each marker once")
    gaps = np.diff(np.column_stack([at.reshape(-1, 3), out_ends[1:][moved]])) - 3
    sizes = np.zeros((len(form), 3), np.int64)
    sizes[~moved, 0] = np.diff(out_ends)[~moved]
    sizes[moved] = np.where(form[moved, None] == PSM, gaps[:, [0, 2, 1]], gaps[:, [1, 2, 0]])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ends = bounds[::3]
    places = _layout(sizes, form, ends)[0]
    text = np.empty(ends[-1], np.uint8)
    for a, to in _targets(bounds[:-1].reshape(-1, 3), places, len(text)):
        text[a: a + len(to)] = data[to]
    return _texts_of(text, ends)


def with_middle_last(docs: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 1,
                     rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with ``_fim``: units, form, output, and the characters of prefix and middle.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    (unchanged).  Cuts and form depend on the seed and the row's id alone, so reruns agree and
    repeated ids are cut alike; a NULL id counts as an empty one.  NULL and empty texts, and
    texts that hold a marker already, stay plain, with NULL lengths.  All columns are kept but
    one named ``_fim``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf("n long, form string, output string, prefix_chars long, middle_chars long")
    def run(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        drawn = np.column_stack([x.to_numpy(zero_copy_only=False) for x in (a, b, c, d)])
        return pa.concat_arrays([rearrange(texts[i:j], drawn[i:j], rearranged, suffix_first) for i, j in _slices(texts)])

    return docs.withColumn("_fim", run(F.coalesce(F.col(text), F.lit("")), *draws))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was built from, found by its markers and form alone."""
    @F.arrow_udf("string")
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.concat_arrays([put_back(outputs[i:j], forms[i:j]) for i, j in _slices(outputs)])

    return run(output, form)
