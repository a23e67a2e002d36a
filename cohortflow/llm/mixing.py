"""Mix documents of overlapping sources to target weights by a min-cost flow.

Documents are first summed by membership pattern, the set of sources they belong to.  The
flow then routes each pattern's words to the quotas of its sources.  Using a pattern again
costs more every time, so all documents are used once before any is repeated and repeats
spread evenly.  The network has one node for each pattern and source and never sees a
document.  Last, each pattern's amount becomes whole copies of every document plus a seeded
choice of documents for the remainder.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W
from pyspark.sql.types import LongType

from cohortflow.session import stage_table

MOST_REPEATS = 3
#: Documents above this share of their pattern are chosen one by one; there are at most 200 of them.
LARGE = 1 / 200
BINS = 4096


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between ASCII white space; NULL has none."""
    return texts.map(lambda t: len(t.encode("utf-8", "surrogatepass").split()) if t else 0).astype("int64")


def quotas(sizes: dict, weights: dict, total: float, most: float = MOST_REPEATS) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a source cannot take is shared again among the others by weight.
    """
    out, free = {}, dict(weights)
    while free:
        scale = (total - sum(out.values())) / sum(free.values())
        full = {s: float(most * sizes[s]) for s, w in free.items() if w * scale > most * sizes[s]}
        if not full:
            return out | {s: w * scale for s, w in free.items()}
        out |= full
        free = {s: w for s, w in free.items() if s not in full}
    return out


def route(capacity: dict[tuple, float], quota: dict, most: int = MOST_REPEATS) -> dict[tuple, float]:
    """Words to take of each pattern so that its sources' quotas are met at the least cost.

    The n-th use of a pattern costs n for each word.  Sources that share no pattern are
    solved apart, so patterns of a single source need one step each.
    """
    by_source = defaultdict(list)
    for p in capacity:
        for s in p:
            by_source[s].append(p)
    taken, seen = dict.fromkeys(capacity, 0.0), set()
    for first in by_source:
        if first in seen:
            continue
        group, todo = {first}, [first]
        while todo:
            near = {s for p in by_source[todo.pop()] for s in p} - group
            group |= near
            todo.extend(near)
        seen |= group
        patterns = {p for s in group for p in by_source[s]}
        taken |= _cheapest_flow({p: capacity[p] for p in patterns}, {s: quota[s] for s in group}, most)
    return taken


def _cheapest_flow(capacity: dict[tuple, float], quota: dict, most: int) -> dict[tuple, float]:
    """Successive cheapest paths from a pattern's next use to an open quota."""
    used, left = dict.fromkeys(capacity, 0.0), dict(quota)
    sent = defaultdict(float)  # (pattern, source) -> words
    small = 1e-9 * (sum(capacity.values()) + 1)
    members = defaultdict(list)
    for p in capacity:
        for s in p:
            members[s].append(p)
    for use in range(1, most + 1):
        # all paths that start with this use cost the same; moving words between sources is free
        for p in sorted(capacity, key=repr):
            while (room := use * capacity[p] - used[p]) > small:
                back, todo, end = {("p", p): None}, deque([("p", p)]), None
                while todo and end is None:
                    kind, x = node = todo.popleft()
                    if kind == "s" and left[x] > small:
                        end = node
                        break
                    steps = [("s", s) for s in x] if kind == "p" else [("p", q) for q in members[x] if sent[q, x] > small]
                    for n in steps:
                        if n not in back:
                            back[n] = node
                            todo.append(n)
                if end is None:
                    break
                path = [end]
                while back[path[-1]]:
                    path.append(back[path[-1]])
                path.reverse()
                undone = [(b[1], a[1]) for a, b in zip(path, path[1:]) if a[0] == "s"]
                amount = min([room, left[end[1]], *(sent[k] for k in undone)])
                for a, b in zip(path, path[1:]):
                    if a[0] == "p":
                        sent[a[1], b[1]] += amount
                    else:
                        sent[b[1], a[1]] -= amount
                used[p] += amount
                left[end[1]] -= amount
    return used


def _fill(sizes: list[int], goal: float) -> list[int]:
    """Take items in order while they fit, then one more if that comes closer to ``goal``."""
    picks, total = [], 0
    for s in sizes:
        picks.append(int(total + s <= goal))
        total += s * picks[-1]
    rest = [(s, i) for i, s in enumerate(sizes) if not picks[i] and s]
    if rest and abs(total + min(rest)[0] - goal) < goal - total:
        picks[min(rest)[1]] = 1
    return picks


def _with_figures(rows: DataFrame, figures: list[tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """``rows`` with the figures of their pattern.

    Spark knows the size of the figures, one row for each pattern, so it sends them to the
    rows' tasks; rows are not dealt by pattern, of which one may hold a third of them.
    """
    table = pa.table([pa.array(c, t) for c, t in zip(zip(*figures) if figures else [()] * len(columns), columns.values())], names=["_p", *list(columns)[1:]])
    return rows.join(rows.sparkSession.createDataFrame(table), F.col("_pattern").eqNullSafe(F.col("_p"))).drop("_p")


def mix(docs: DataFrame, sources: Column, weigh, id_col: str = "doc_id", text: str = "text", seed: int = 42,
        most: int = MOST_REPEATS) -> DataFrame:
    """(id, sources, size, source_size, target, copies) of every row: how often the mix takes it.

    ``sources`` is an array of names, NULL being a source like any other; ``weigh`` turns
    the list of all names, in code-point order with NULL last, into their weights.  All
    quotas together equal the words of the corpus.  ``source_size`` and ``target`` are those
    of the row's first source.  A NULL or blank text has size 0 and counts for nothing, a row
    without any source is never taken, repeated rows are chosen separately, and an empty
    table gives an empty result.
    """
    rows = stage_table(docs.select(F.col(id_col).alias("_id"), F.array_sort(F.array_distinct(sources)).alias("_sources"),
                                   word_count(text).alias("_size"))
                       .withColumn("_pattern", F.to_json("_sources"))
                       .withColumn("_order", F.xxhash64("_id", "_size", F.lit(seed))), "mix-sizes")
    # one row for each set of sources that occurs
    found = rows.groupBy("_pattern").agg(F.first("_sources").alias("s"), F.sum("_size").alias("n")).collect()
    capacity = {tuple(r["s"] or ()): r["n"] for r in found}
    sizes = defaultdict(int)
    for p, n in capacity.items():
        for s in p:
            sizes[s] += n
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = quotas(sizes, dict(zip(names, weigh(names))), sum(capacity.values()), most) if names else {}
    taken = route(capacity, target, most)
    plan = []
    for r in found:
        p = tuple(r["s"] or ())
        whole = min(most, int(taken[p] / r["n"] + 1e-9)) if r["n"] else 0
        plan.append((r["_pattern"], r["n"], whole, float(max(0.0, taken[p] - whole * r["n"])),
                     sizes[p[0]] if p else 0, float(target[p[0]]) if p else 0.0))
    columns = {"_pattern": pa.string(), "_words": pa.int64(), "_whole": pa.int32(), "_rest": pa.float64(), "source_size": pa.int64(),
               "target": pa.float64()}
    d = _with_figures(rows, plan, columns)

    is_large = F.col("_size") > F.col("_words") * LARGE

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_order", "_size"])
        share = group["_size"].sum() / group["_words"].iat[0]
        return group.assign(_more=_fill(group["_size"].tolist(), group["_rest"].iat[0] * share))

    schema = d.withColumn("_more", F.lit(0)).schema
    large = d.filter(is_large).groupBy("_pattern").applyInPandas(choose, schema)
    used = dict(large.groupBy("_pattern").agg(F.sum(F.col("_size") * F.col("_more"))).collect())
    goals = [(p, max(0.0, rest - (used.get(p) or 0))) for p, _, _, rest, _, _ in plan]
    small = (_with_figures(d.filter(~is_large), goals, {"_pattern": pa.string(), "_goal": pa.float64()})
             .withColumn("_bin", F.pmod("_order", F.lit(BINS))))
    # the seeded order is cut within one bin of each pattern; only that bin is sorted
    bins = small.groupBy("_pattern", "_bin").agg(F.sum("_size").alias("n"), F.first("_goal").alias("_goal"))
    before = F.sum("n").over(W.Window.partitionBy("_pattern").orderBy("_bin")) - F.col("n")
    cut = (bins.withColumn("_before", before).filter("_before < _goal")
           .groupBy("_pattern").agg(F.max("_bin"), F.max("_before")))
    cuts = {p: (at, float(n)) for p, at, n in cut.collect()}
    small = _with_figures(small, [(p, *cuts.get(p, (-1, 0.0))) for p, *_ in plan],
                          {"_pattern": pa.string(), "_cut": pa.int64(), "_before": pa.float64()})
    sure = small.filter("_bin != _cut").withColumn("_more", F.expr("int(_bin < _cut)"))
    run = F.sum("_size").over(W.Window.partitionBy("_pattern").orderBy("_order", "_id").rowsBetween(W.Window.unboundedPreceding, 0))
    edge = small.filter("_bin = _cut").withColumn("_more", (F.col("_before") + run - F.col("_size") / 2 <= F.col("_goal")).cast("int"))
    names = ["_id", "_sources", "_size", "source_size", "target", "_whole", "_more"]
    return (large.select(names).union(sure.select(names)).union(edge.select(names))
            .select(F.col("_id").alias(id_col), F.col("_sources").alias("sources"), F.col("_size").alias("size"),
                    "source_size", "target", (F.col("_whole") + F.col("_more")).alias("copies")))


def mixed_documents(docs: DataFrame, sources: Column, weigh, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it was chosen.

    Rows that share an id are taken as often as the one chosen most.
    """
    chosen = (mix(docs, sources, weigh, id_col, text).filter("copies > 0")
              .groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies")))
    return (docs.join(chosen, F.col(id_col).eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.expr("sequence(1, _copies)"))).select(*docs.columns))
