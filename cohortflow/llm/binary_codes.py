"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors are rotated so that the signs of their coordinates lose as little as possible; the
rotation is learned by turning the sample's codes and the rotation into each other's best fit.
Several rotations from different starts give enough balanced bits for all tables, each keyed by
its own stretch of the code.  Longer keys, as large inputs need, match less often, so tables
are added, and in the end keys shortened, until enough pairs at the least cosine share a key.
Vectors that share a stretch are compared by their original values in double precision.

Subtracting the mean first balances the bits.  Where vectors share a common direction it also
drives near ones apart, so it is left out if too few pairs meet with it.  Vectors of each
length have tables of their own; those too rare to learn from get random ones.

A pair counts in the first table where it meets, so links are counted without listing them,
and only links that connect something new leave a bucket.  Equal vectors are one row with a
multiplicity until the end.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.blocks import compare_in_buckets
from cohortflow.llm.text import seeded_sample
from cohortflow.operators.graph import connected_components
from cohortflow.session import stage_table

#: Vectors that the rotations are learned from, if there are more, chosen by a hash of their id.
SAMPLE = 20_000
#: Tables at least and at most.  Where the most don't find enough pairs, keys are shortened.
TABLES, MOST_TABLES = 12, 48
#: Share of the pairs at the least cosine that must meet in a table.
FOUND = 0.97
#: Vectors of one length in the sample that tables are learned from at least, and the shortest key of a first try.
LEARNABLE, FEWEST_BITS = 100, 8
ROWS_AT_ONCE = 256


def learn_rotations(sample: np.ndarray, bits: int, learned: int, centred: bool = True, rounds: int = 40,
                    seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(mean, matrix): the signs of (unit vector - mean) @ matrix are ``bits`` code bits.

    Bits after the first ``learned`` come from random rotations: in few dimensions learned ones resemble each other.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0) * centred
    _, _, axes = np.linalg.svd((unit - mean).T @ (unit - mean))
    rng, made, d = np.random.default_rng(seed), [], unit.shape[1]
    flat = (unit - mean) @ axes.T
    while len(made) * d < bits:
        turn, _ = np.linalg.qr(rng.normal(size=(d, d)))
        for _ in range(rounds if len(made) * d < learned else 0):
            u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = u @ v
        made.append(axes.T @ turn)
    return mean, np.concatenate(made, axis=1)[:, :bits]


def table_keys(vectors: np.ndarray, mean: np.ndarray, matrix: np.ndarray, bits: int) -> np.ndarray:
    """One row of keys for each vector, a key of ``bits`` bits for each table."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    on = ((unit - mean) @ matrix > 0).reshape(len(vectors), -1, bits)
    return on @ (1 << np.arange(bits, dtype=np.int64))


def key_bits(vectors: int) -> int:
    """Bits of a table's key: about 16 vectors share one, within bounds."""
    return min(24, max(FEWEST_BITS, math.ceil(math.log2(vectors + 1)) - 4))


def partners(vectors: np.ndarray, cosine: float, seed: int = 6, towards: np.ndarray | None = None) -> np.ndarray:
    """For each vector another one at the given cosine, in a random direction or towards a given vector.

    A given vector that is nearer than that is the partner itself.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    goal = np.random.default_rng(seed).normal(size=unit.shape) if towards is None else towards / np.linalg.norm(towards, axis=1, keepdims=True)
    along = (goal * unit).sum(axis=1, keepdims=True)
    aside = goal - along * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = cosine * unit + math.sqrt(max(0.0, 1 - cosine ** 2)) * aside
    return moved if towards is None else np.where(along >= cosine, goal, moved)


def learn_tables(sample: np.ndarray, bits: int, least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean, matrix, bits of a key) of tables in which enough pairs at cosine ``least`` meet.

    Every fifth vector is kept from the learning to measure that, with partners in all
    directions and with partners towards other vectors, where real ones lie.
    """
    held = np.arange(len(sample)) % 5 == 0
    some, rest = (sample[held], sample[~held]) if len(sample) > 100 else (sample, sample)
    near, tables = [partners(some, least), partners(some, least, towards=np.roll(some, 1, axis=0))], TABLES
    while True:
        for centred in (True, False):
            mean, matrix = learn_rotations(rest, tables * bits, TABLES * bits, centred)
            keys = table_keys(some, mean, matrix, bits)
            if min((keys == table_keys(v, mean, matrix, bits)).any(axis=1).mean() for v in near) >= FOUND or bits == 1:
                return mean, matrix, bits
        if tables < MOST_TABLES:
            tables = min(MOST_TABLES, tables * 3 // 2)
        else:
            bits -= 1


@cache
def random_tables(size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean, matrix, bits of a key) for vectors of a length too rare to learn from."""
    return np.zeros(size), np.random.default_rng(size).normal(size=(size, TABLES * FEWEST_BITS)), FEWEST_BITS


def count_and_connect(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int,
                      part: np.ndarray, same: bool, least: float) -> pd.DataFrame:
    """(a, b, n): links that connect the block's rows, and how many vectors each row newly links with."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n, root, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for at in range(0, len(ids), ROWS_AT_ONCE):
        i, j = np.nonzero(unit[at: at + ROWS_AT_ONCE] @ unit.T >= least)
        i += at
        new = (i < j) if same else (i < j) & (part[i] != part[j])
        i, j = i[new], j[new]
        first = (keys[i] == keys[j]).argmax(axis=1) == table
        i, j = i[first], j[first]
        n += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
        while (apart := root[i] != root[j]).any():
            i, j = i[apart], j[apart]
            a, b = np.maximum(root[i], root[j]), np.minimum(root[i], root[j])
            a, one = np.unique(a, return_index=True)  # each group joins one smaller group at a time
            found += list(zip(ids[i[one]], ids[j[one]], [0] * len(one)))
            to = np.arange(len(ids))
            to[a] = b[one]
            while (to != to[to]).any():
                to = to[to]
            root = to[root]
    found += [(x, x, c) for x, c in zip(ids[n > 0], n[n > 0])]
    return pd.DataFrame(found, columns=["a", "b", "n"])


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", least: float = 0.95,
                           sample: int = SAMPLE) -> DataFrame:
    """(id, n_links, component_id, kept) of every row, linking vectors with cosine ``least`` or more.

    ``component_id`` is the least id that can be reached over links, and ``kept`` marks that
    row.  Vectors that are NULL, zero or hold a NULL or non-finite value have no links, and
    only vectors of one length link with each other.  Other columns are not read, and an empty table gives an empty result.
    The tables' keys grow with the logarithm of the number of rows, and the number of tables with the keys.
    """
    kind = rows.schema[vector].dataType.simpleString()
    # adding 0.0 turns -0.0 into 0.0, so equal vectors are equal as groups
    base = rows.select(F.col(id_col).alias("_id"), F.transform(vector, lambda v: v + F.lit(0.0)).cast(kind).alias("_v"))
    sound = F.coalesce(F.forall("_v", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("_v", lambda v: v != 0), F.lit(False))
    base = base.withColumn("_v", F.when(sound & F.col("_id").isNotNull(), F.col("_v")))
    each = stage_table(base.filter("_v is not null").groupBy("_v").agg(F.min("_id").alias("_first"), F.count("*").alias("_copies")), "distinct-vectors")
    some = seeded_sample(each, "_first", sample).select("_v").toPandas()["_v"]
    whole, learned = each.count(), {}
    for size, vectors in some.groupby(some.map(len)):
        if len(vectors) >= LEARNABLE:
            learned[size] = learn_tables(np.stack(vectors).astype(float), key_bits(whole * len(vectors) // len(some)), least)

    # a key holds the vectors' length, the number of the table, and up to 24 bits of the code
    def into_tables(batches):
        for batch in batches:
            for size, b in batch.groupby(batch["_v"].map(len)):
                keys = table_keys(np.stack(b["_v"]).astype(float), *(learned.get(size) or random_tables(size)))
                for t in range(keys.shape[1]):
                    yield pd.DataFrame({"_key": size << 32 | t << 24 | keys[:, t], "_first": b["_first"], "_copies": b["_copies"], "_v": b["_v"]})

    def compare(block, part, same):
        v, key = np.stack(block["_v"]).astype(float), int(block["_key"].iat[0])
        keys = table_keys(v, *(learned.get(v.shape[1]) or random_tables(v.shape[1])))
        return count_and_connect(block["_first"].to_numpy(), v, block["_copies"].to_numpy(), keys, key >> 24 & 0xFF, part, same, least)

    placed = each.mapInPandas(into_tables, f"_key long, _first long, _copies long, _v {kind}")
    found = stage_table(compare_in_buckets(placed, "_key", "_first", compare, "a long, b long, n long"), "vector-links")
    links = found.groupBy(F.col("a").alias("_first")).agg(F.sum("n").alias("_n"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "_first")
    known = (each.join(links, "_first", "left").join(groups, "_first", "left")
             .select("_v", (F.coalesce("_n", F.lit(0)) + F.col("_copies") - 1).alias("n_links"), F.coalesce("component", "_first").alias("component_id")))
    return (base.join(known, "_v", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
