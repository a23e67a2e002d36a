"""Near-duplicate texts by SimHash, with Golay-code fuzzy hashing of the fingerprints.

A fingerprint takes, bit by bit, the majority over the 64-bit hashes of a text's word
shingles, so texts with few changed words differ in few bits.  To find fingerprints at
most three bits apart without comparing all of them:

* Three errors leave one of the four 16-bit quarters intact, and at least one half of the
  other 48 bits with one error or none.
* 23 bits of each half are decoded with the perfect binary Golay code: every 23-bit word
  lies within three bits of exactly one codeword.  Words with even parity also list the
  codewords four bits away.  Two words at most one bit apart then share a codeword, since
  one of them is even and lists all codewords near the other.
* The intact quarter and the codeword's index form the key (28 bits for each of eight
  tables, about 25 keys a fingerprint).  Fingerprints under one key are verified bit by bit.

Equal fingerprints are collapsed first, and only links that connect something new leave a
bucket, so a large group of copies costs no more than its distinct fingerprints.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.blocks import compare_in_buckets
from cohortflow.operators.graph import connected_components
from cohortflow.session import stage_table

MAX_BITS = 3
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 18
#: The Golay code's generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's 64-bit SimHash as an unsigned integer; 0 without any word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size, total = min(shingle, len(words)), len(words) - min(shingle, len(words)) + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at: min(at + CHUNK, total) + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with a column ``_fp``: the fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("_fp", simhash(F.col(text)))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: the syndromes of the Golay code."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the one error pattern of up to three bits, and the five of four bits or -1."""
    near, far = np.zeros(2048, np.int64), np.full((2048, 5), -1, np.int64)
    patterns = [np.array([sum(1 << i for i in c) for c in combinations(range(23), n)]) for n in range(5)]
    for p in patterns[:4]:
        near[_remainder(p)] = p
    of = _remainder(patterns[4])
    order = np.argsort(of, kind="stable")
    far[of[order].reshape(-1, 5)[:, 0]] = patterns[4][order].reshape(-1, 5)
    return near, far


def codeword_lists(words: np.ndarray) -> np.ndarray:
    """A row for each 23-bit word: the 12-bit index of the nearest codeword, then up to five more or -1.

    Any two words that differ in one bit at most have an index in common.
    """
    near, far = _error_patterns()
    s = _remainder(words)
    more = far[s]
    even = np.bitwise_count(words) % 2 == 0
    return np.concatenate([((words ^ near[s]) >> 11)[:, None],
                           np.where((more >= 0) & even[:, None], (words[:, None] ^ more) >> 11, -1)], axis=1)


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key): two fingerprints at most three bits apart share a key."""
    prints = prints.astype(np.uint64)
    quarters = [(prints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    at, keys = [], []
    for q in range(4):
        a, b, c = (quarters[i] for i in range(4) if i != q)
        rest = a | b << 16 | c << 32
        for half in range(2):
            lists = codeword_lists(rest >> 24 * half & 0x7FFFFF)
            row, col = np.nonzero(lists >= 0)
            at.append(row)
            keys.append((2 * q + half) << 28 | quarters[q][row] << 12 | lists[row, col])
    return np.concatenate(at), np.concatenate(keys)


def spanning_links(prints: np.ndarray, bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints reachable from each other in steps of ``bits``.

    Each fingerprint is compared with those not reached yet, so a dense group is done
    after few comparisons and yields one link for each member but one.
    """
    left, a, b = prints, [], []
    while left.size:
        todo, left = [left[:1]], left[1:]
        while todo and left.size:
            batch = todo.pop()
            for one in batch:
                near = np.bitwise_count(left ^ one) <= bits
                if near.any():
                    hits, left = left[near], left[~near]
                    a.append(np.full(hits.size, one))
                    b.append(hits)
                    todo.append(hits)
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links between the distinct values of ``_fp`` that give their connected components."""
    def keys(batches):
        for batch in batches:
            fp = batch["_fp"].to_numpy()
            at, key = bucket_keys(fp.view(np.uint64))
            yield pd.DataFrame({"_key": key, "_fp": fp[at]})

    def verify(block, part, same):
        a, b = spanning_links(np.unique(block["_fp"].to_numpy()).view(np.uint64))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    keyed = prints.select("_fp").distinct().mapInPandas(keys, "_key long, _fp long")
    return compare_in_buckets(keyed, "_key", "_fp", verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every row: groups of texts linked at three bits or fewer.

    ``component_id`` is the least id that can be reached over links, its own included.
    A NULL or blank text has fingerprint zero and links like any other; a text shorter
    than a shingle is hashed whole.  Repeated rows are returned as often as they occur, a
    NULL id is never chosen while the group has another, other columns are not read, and
    an empty table gives an empty result.
    """
    prints = stage_table(with_fingerprints(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), "_text", shingle)
                         .select("_id", "_fp"), "fingerprints")
    groups = connected_components(link_fingerprints(prints))
    least = prints.groupBy("_fp").agg(F.min("_id").alias("_least"))
    reach = (least.join(groups, F.col("_fp") == F.col("node"), "left")
             .select("_fp", "_least", F.coalesce("component", "_fp").alias("_group")))
    first = reach.groupBy("_group").agg(F.min("_least").alias("component_id"))
    by_print = reach.join(first, "_group").select("_fp", "component_id")
    return prints.join(by_print, "_fp").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` without the rows whose group of near-duplicates has a smaller id.

    Rows with a NULL id stay, as nothing can name them.
    """
    groups = near_duplicate_groups(docs, id_col, text, shingle)
    extra = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti")
