"""Compare the members of each bucket with each other, in tasks of bounded size.

A hash index puts rows that may match under one key.  Here a bucket is handed to a
plain function as arrays instead of being joined with itself, so a bucket of m rows
never becomes m * m rows.  A bucket above ``limit`` rows is cut into parts, and every
pair of parts becomes a block of its own: each pair of rows still meets exactly once,
and no task holds more than two parts of a bucket at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_buckets(rows: DataFrame, key: str, member: str, compare: Callable, schema: str,
                       limit: int = 4096) -> DataFrame:
    """Run ``compare(block, part, same)`` on each block of rows with an equal ``key``.

    ``block`` is a frame of the rows, ``part`` says which of the two parts each row belongs
    to, and ``same`` is true when the block pairs a part with itself (else only pairs
    across the parts are new).  ``member`` names the column that deals rows to parts.
    It returns a frame of ``schema`` or None.  Blocks of a single row are skipped.
    """
    large = (rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > limit)
             .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    dealt = (rows.join(large, key, "left")
             .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("_p", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
             .withColumn("_q", F.explode(F.expr("sequence(0, _parts - 1)")))
             .withColumns({"_x": F.least("_p", "_q"), "_y": F.greatest("_p", "_q")})
             .drop("_parts", "_q"))
    ordered = dealt.repartition(key, "_x", "_y").sortWithinPartitions(key, "_x", "_y")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, [key, "_x", "_y"]):
            same = block["_x"].iat[0] == block["_y"].iat[0]
            found = compare(block, block["_p"].to_numpy(), same)
            if found is not None and len(found):
                yield found

    return ordered.mapInPandas(run, schema)


def _blocks(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The runs of equal keys with two rows or more, also those that span batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        cols = [batch[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in cols])) + 1
        starts = np.concatenate([[0], cuts, [len(batch)]])
        if rest and all(rest[-1][k].iat[-1] == c[0] for k, c in zip(keys, cols)):
            rest.append(batch.iloc[: starts[1]])
            starts = starts[1:]
        if len(starts) > 1:
            if sum(map(len, rest)) > 1:
                yield pd.concat(rest)
            for i in np.flatnonzero(np.diff(starts[:-1]) > 1):
                yield batch.iloc[starts[i]: starts[i + 1]]
            rest = [batch.iloc[starts[-2]:]]
    if sum(map(len, rest)) > 1:
        yield pd.concat(rest)
