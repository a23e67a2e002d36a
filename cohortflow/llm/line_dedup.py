"""Drop lines that many documents repeat, by probing a sharded minimal perfect hash.

1. Every distinct line is hashed to 128 bits, and hashes are dealt to shards.  A task sends
   at most a few documents for each line, so a line found everywhere stays small.
2. Each shard's hashes get a minimal perfect hash function.  Its numbers index compact
   arrays: a fingerprint, the number of documents up to the limit, and for repeated lines
   the document that keeps them.
3. The documents' hashes meet their shard's arrays in one task and are looked up there; texts
   stay where they are, and only repeated lines are answered.  The few lines that are so
   common that they would fill a task go to all tasks instead; their number has a fixed bound.
4. Each document drops the lines named for it.

The size of a shard is bounded by the length of all texts, as a line has a least length.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import perfect_hash
from cohortflow.session import stage_table

#: Characters of a line that may be dropped, and documents that must hold it.
LEAST_CHARS, LEAST_DOCS = 20, 3
#: Bytes of text for each shard: less than 1.6 million lines of 20 characters.
SHARD_BYTES = 1 << 25
#: Lines at most that are answered in every task.
COMMON = 10_000
NO_ID = -(1 << 63)


def key_of(line: bytes) -> bytes:
    """What makes two lines equal: the line in lower case (ASCII) without blanks around it."""
    return line.strip().lower()


def line_hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes for each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)


def is_long(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (len(key) >= 4 * chars or key.isascii() or len(key.decode("utf-8", "replace")) >= chars)


def distinct_lines(ids: np.ndarray, texts: pd.Series, chars: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, id): each document's distinct lines that are long enough."""
    keys = [[k for k in set(map(key_of, t.split(b"\n"))) if is_long(k, chars)] for t in texts]
    return line_hashes([k for ks in keys for k in ks]), np.repeat(ids, [len(ks) for ks in keys])


def first_documents(hashes: np.ndarray, ids: np.ndarray, docs: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """For each line its greatest ``most`` distinct ids, and on the first of them the sum of ``docs``."""
    order = np.lexsort((~ids, hashes[:, 1], hashes[:, 0]))
    hashes, ids, docs = hashes[order], ids[order], docs[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1))[: len(ids)]
    total = np.add.reduceat(docs, np.flatnonzero(new)) if len(ids) else docs
    other = new | np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    hashes, ids, new = hashes[other], ids[other], new[other]
    starts = np.flatnonzero(new)
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    docs = np.zeros(len(ids), np.int64)
    docs[starts] = total
    kept = place < most
    return hashes[kept], ids[kept], docs[kept], place[kept]


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def shard_arrays(rows: pd.DataFrame, docs: int, common: int) -> pd.DataFrame:
    """The arrays of one shard, and apart from them its lines in more than ``common`` documents."""
    hashes = rows[["h1", "h2"]].to_numpy().view(np.uint64)
    hashes, ids, total, place = first_documents(hashes, rows["id"].to_numpy(), rows["docs"].to_numpy(), docs)
    starts = np.flatnonzero(place == 0)
    held, keeper = np.diff(np.append(starts, len(ids))), ids[starts]
    keys, total = hashes[starts], total[starts]
    numbers = perfect_hash.build(keys[:, 0], keys[:, 1])
    order = np.argsort(numbers.index(keys[:, 0], keys[:, 1]))
    repeated = held[order] >= docs
    often = (held >= docs) & (total > common)
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1],
        "arrays": [_packed(words=numbers.words, sizes=numbers.sizes, prints=keys[order, 1].astype(np.uint32),
                           counts=np.minimum(held[order], docs).astype(np.uint8), keepers=keeper[order][repeated])],
        "common": [keys[often, 0].tobytes() + keeper[often].tobytes()]})


class LineCounts:
    """A shard's arrays, ready to be probed."""

    def __init__(self, packed: bytes, docs: int):
        held = np.load(io.BytesIO(packed))
        self.numbers = perfect_hash.PerfectHash(held["words"], held["sizes"])
        self.prints, self.keepers = held["prints"], held["keepers"]
        self.repeated = held["counts"] >= docs
        self.before = np.cumsum(self.repeated) - self.repeated

    def is_extra(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether the line is repeated and another document keeps it."""
        at = self.numbers.index(hashes[:, 0], hashes[:, 1])
        at = np.where((at >= 0) & (self.prints[at] == hashes[:, 1].astype(np.uint32)), at, -1)
        extra = (at >= 0) & self.repeated[at]
        extra[extra] = self.keepers[self.before[at[extra]]] != ids[extra]
        return extra


def _answers(docs: int) -> Callable:
    """Look up hashes sorted by shard, each shard led by its arrays."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            leads = np.flatnonzero(batch["arrays"].notna())
            for lo, hi in zip([0, *leads], [*leads, len(batch)]):
                part = batch.iloc[lo:hi]
                if len(part) and part["arrays"].iat[0] is not None:
                    counts, part = LineCounts(part["arrays"].iat[0], docs), part.iloc[1:]
                if len(part):
                    extra = counts.is_extra(part[["h1", "h2"]].to_numpy().view(np.uint64), part["id"].to_numpy())
                    yield part.loc[extra, ["id", "h1"]]
    return run


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS,
                           least_docs: int = LEAST_DOCS, common: int = COMMON) -> DataFrame:
    """``docs`` with ``_lines``: the number of lines, how many were dropped, and the text of the rest.

    Lines are equal if they are so in lower case (A-Z) without blanks around them.  A line of
    ``least_chars`` characters or more that ``least_docs`` documents hold is dropped from all
    but the one with the greatest id, which keeps every occurrence.

    Ids must be integers.  Rows with equal ids count as one document, and so do those with a
    NULL id, which counts as the least.  A NULL or empty text is one empty line.  All columns
    are kept but one named ``_lines``.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(key.alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    often = size // (least_chars * common)

    def frame(hashes: np.ndarray, ids: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
        signed = hashes.view(np.int64)
        return pd.DataFrame({"shard": (hashes[:, 0] % np.uint64(shards)).astype(np.int64), "h1": signed[:, 0], "h2": signed[:, 1], "id": ids, **more})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, ids = distinct_lines(batch["id"].to_numpy(), batch["text"], least_chars)
            hashes, ids, n, _ = first_documents(hashes, ids, np.ones(len(ids), np.int64), least_docs)
            yield frame(hashes, ids, docs=n)

    index = stage_table(
        texts.mapInPandas(count, "shard long, h1 long, h2 long, id long, docs long").groupBy("shard")
        .applyInPandas(lambda rows: shard_arrays(rows, least_docs, often), "shard long, arrays binary, common binary"), "line-counts")
    known = [np.frombuffer(r["common"], np.int64).reshape(2, -1)
             for r in index.filter(F.length("common") > 0).select("common").collect()]
    keepers = dict(np.concatenate(known, axis=1).T.tolist()) if known else {}
    held_by_all = np.array(sorted(keepers), np.int64)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = frame(*distinct_lines(batch["id"].to_numpy(), batch["text"], least_chars))
            yield rows[~np.isin(rows["h1"].to_numpy(), held_by_all)]

    probes = texts.mapInPandas(probe, "shard long, h1 long, h2 long, id long").withColumn("arrays", F.lit(None).cast("binary"))
    zero = F.lit(0).cast("long")
    met = (probes.unionByName(index.select("shard", zero.alias("h1"), zero.alias("h2"), zero.alias("id"), "arrays"))
           .repartition("shard").sortWithinPartitions("shard", F.col("arrays").isNull()))
    extra = met.mapInPandas(_answers(least_docs), "id long, h1 long").groupBy("id").agg(F.collect_set("h1").alias("_extra"))

    @F.pandas_udf("n long, dropped long, text string")
    def drop(ids: pd.Series, texts: pd.Series, extras: pd.Series) -> pd.DataFrame:
        out = []
        for i, t, extra in zip(ids, texts, extras):
            lines = t.split(b"\n")
            rest = lines
            if extra is not None or keepers:
                gone = set() if extra is None else set(extra.tolist())
                hashes = line_hashes(list(map(key_of, lines))).view(np.int64)[:, 0].tolist()
                rest = [line for line, h in zip(lines, hashes) if h not in gone and keepers.get(h, i) == i]
            out.append((len(lines), len(lines) - len(rest), b"\n".join(rest).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n", "dropped", "text"])

    return (docs.withColumn("_id", key).join(extra.withColumnRenamed("id", "_id"), "_id", "left")
            .withColumn("_lines", drop("_id", F.coalesce(F.col(text), F.lit("")).cast("binary"), "_extra"))
            .drop("_id", "_extra"))
