"""Audit how the sources of a language differ in their words, by count-level bitmaps.

A source's rate of a term depends on the term's count alone.  So the difference between two
sources, summed over all terms, needs only the number of terms with each pair of counts.
For each source and count, a bitmap marks the terms that occur that often; AND and a bit
count of two bitmaps give one cell of the pair's table, and the cell is multiplied by the
difference of the two rates.  Terms that a source lacks are the complement of its bitmaps.

Terms are numbered in blocks of 64 with terms of similar frequency.  Frequent terms, which
nearly all have counts of their own, then don't thin out the bitmaps of the many rare ones,
whose few counts they share.  Blocks are compared by tasks of bounded size.

All arithmetic is exact, in integers and decimals without fractions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.blocks import compare_in_buckets
from cohortflow.llm.text import text_slices
from cohortflow.session import stage_table

#: Documents of a language that must hold a term, and terms listed for each source.
MIN_DOCS, TOP = 10, 10
SCALE = 1_000_000_000
#: Bytes of neighbouring texts split at a time, and of a single text that is longer; counts handed on at a time.
SPLIT, PIECE, HANDED_ON = 1 << 25, 1 << 22, 50_000
COUNTED = ["lang", "source", "term", "n", "docs"]
#: Terms that are numbered together.
NUMBERED = 1 << 16
#: ASCII letters in lower case; every other ASCII character ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size; each text gives one list or more."""
    at = 0
    while len(text) - at > PIECE:
        piece = text[at: at + PIECE].translate(TERM_BYTES)
        cut = piece.rfind(b" ") + 1
        if not cut:  # a term longer than a piece is taken with all the rest
            break
        yield piece[:cut].split()
        at += cut
    yield text[at:].translate(TERM_BYTES).split()


def batch_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, n, docs) of the texts of one batch, by sorting the pairs of term and text."""
    langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    _, offsets, data = batch["text"].buffers()
    offsets = np.frombuffer(offsets, np.int32)[batch["text"].offset:][: len(batch) + 1]
    plain = bytes(memoryview(data or b"")[offsets[0]: offsets[-1]]).translate(TERM_BYTES)
    texts = pa.Array.from_buffers(pa.string(), len(batch), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain)])
    words = pc.ascii_split_whitespace(texts)
    terms = words.flatten().dictionary_encode()
    order = np.argsort(group, kind="stable")  # texts of a group are neighbours
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pairs = terms.indices.to_numpy().astype(np.int64) * len(batch) + np.repeat(place, pc.list_value_length(words).to_numpy())
    pairs.sort()
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    term, text = np.divmod(pairs[first], len(batch))
    of = group[order][text]
    new = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(of, prepend=-1))
    n, docs = np.diff(np.append(first, len(pairs))[np.append(new, len(first))]), np.diff(new, append=len(first))
    lang, source = np.divmod(of[new], len(sources.dictionary))
    out = pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.dictionary.take(pa.array(term[new])),
         pa.array(n, pa.int64()), pa.array(docs, pa.int64())], COUNTED)
    return out.filter(pc.not_equal(out["term"], ""))  # a text's edges give empty words


def long_text_counts(row: pa.RecordBatch) -> pa.RecordBatch:
    """``batch_counts`` of a single text that is too long to be split at once."""
    n = Counter()
    for terms in terms_of(row["text"][0].as_py().encode()):
        n.update(terms)
    return pa.RecordBatch.from_arrays(
        [pa.array([row[c][0].as_py()] * len(n), pa.string()) for c in ("lang", "source")]
        + [pa.array([t.decode() for t in n], pa.string()), pa.array(n.values(), pa.int64()), pa.array([1] * len(n), pa.int64())], COUNTED)


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents that hold the term; at most a few rows a task for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SPLIT):
                long = len(part) == 1 and pc.binary_length(part["text"])[0].as_py() > SPLIT
                found = long_text_counts(part) if long else batch_counts(part)
                for at in range(0, len(found), HANDED_ON):
                    yield found.slice(at, HANDED_ON)

    return (docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def rate(n: str, total: str, terms: str) -> Column:
    """Smoothed occurrences of a term in SCALE words, rounded down, and one; without terms it is never used."""
    return F.expr(f"1 + ({SCALE} * cast({n} + 2 as decimal(20, 0))) div cast(greatest({total} + 2 * {terms}, 1) as decimal(20, 0))")


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def joint_differences(block: pd.DataFrame, part: np.ndarray, same: bool) -> pd.DataFrame:
    """(lang, a, b, value): the summed difference of each pair of sources over the terms of one block.

    Rows hold a source's bitmap for one count and its rate; the row of count zero holds all terms.
    """
    code, names = pd.factorize(block["source"])
    order = np.argsort(code, kind="stable")
    code, part = code[order], part[order]
    bits, rates, n = (block[c].to_numpy()[order] for c in ("bits", "rate", "n"))
    bits = bits.view(np.uint64)
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    some = np.bitwise_or.reduceat(np.where(n > 0, bits, np.uint64(0)), starts)
    bits = np.where(n > 0, bits, bits & ~some[code])
    a, b, values = [], [], []
    for i, (lo, hi) in enumerate(zip(starts, np.append(starts[1:], len(code)))):
        rest = slice(hi, None) if same else slice(None)
        cells = np.bitwise_count(bits[lo:hi, None] & bits[None, rest])
        x, y = np.nonzero(cells)
        parts = cells[x, y] * difference(rates[lo:hi][x], rates[rest][y])
        sums = np.zeros(len(names), np.int64)
        np.add.at(sums, code[rest][y], parts)
        others = np.arange(i + 1, len(names)) if same else np.flatnonzero(part[starts] > part[lo])
        a += [i] * len(others)
        b += others.tolist()
        values.append(sums[others])
    return pd.DataFrame({"lang": block["lang"].iat[0], "a": names[a], "b": names[b], "value": np.concatenate(values)})


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from others, and its own terms.

    Part ``pair`` lists every other source of the language with the summed difference of all
    term rates, part ``term`` the ``top`` terms that the source uses more than its language
    does.  Ranks go by value, then by item.  Terms are runs of ASCII letters, taken in lower
    case, and other non-ASCII characters; those in fewer than ``min_docs`` documents of a
    language are left out.

    NULL texts, languages and sources count as empty.  Repeated rows count as often as they
    occur.  A source without terms is compared like any other; where a language keeps no
    term, all its pairs have value 0.  Other columns are not read, and an empty table gives
    an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = stage_table(count_terms(docs), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"))
            .filter(F.col("docs") >= min_docs).withColumn("size", F.length(F.bin("all"))))
    shelf = ["lang", "size", "shelf"]
    place = F.row_number().over(Window.partitionBy(*shelf).orderBy("term")) - 1
    numbered = stage_table(
        kept.withColumn("shelf", F.pmod(F.xxhash64("term"), F.lit(1 + kept.count() // NUMBERED))).withColumn("place", place)
        .select("lang", "term", "all", F.concat_ws("/", "size", "shelf", F.expr("place div 64"), "lang").alias("block"),
                F.expr("shiftleft(1L, place % 64)").alias("bit")), "numbered-terms")
    langs = numbered.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("words"))
    known = counts.select("lang", "source", "term", "n").join(numbered, ["lang", "term"])
    groups = (docs.select("lang", "source").distinct()
              .join(known.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "words"]))
    groups = stage_table(groups, "term-totals")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    own = (known.join(groups, ["lang", "source"])
           .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                   rate("n", "total", "terms").alias("p"), rate("all", "words", "terms").alias("q"))
           .filter("p > q").withColumn("value", F.expr("((p - q) * (p - q)) div (p + q)"))
           .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top).drop("p", "q"))

    blocks = (numbered.groupBy("lang", "block").agg(F.bit_or("bit").alias("bits"))
              .union(groups.select("lang", F.concat(F.lit("/"), "lang"), F.lit(0).cast("long")).distinct()))
    levels = (known.groupBy("lang", "block", "source", "n").agg(F.bit_or("bit").alias("bits"))
              .unionByName(blocks.join(groups.select("lang", "source"), "lang").withColumn("n", F.lit(0).cast("long")))
              .join(groups, ["lang", "source"])
              .select("lang", "block", "source", "n", "bits", rate("n", "total", "terms").alias("rate")))
    sums = compare_in_buckets(stage_table(levels, "count-bitmaps"), "block", "source", joint_differences,
                              "lang string, a string, b string, value long")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = (sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
             .select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank")))
    return pairs.unionByName(own)
