"""Filter web captures by dated domain lists: was the address listed when it was fetched?

List entries say that a list takes up or drops a domain at some time.  They become validity
intervals that do not overlap for the same list and domain.  An as-of join then finds, for
each capture, the intervals of its host and all parent domains that hold the fetch time.
Captures are first reduced to distinct pairs of host and time, so popular hosts are not
matched again and again.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W


def host_of(url: Column) -> Column:
    """The address's host in lower case without user, port and closing dot; NULL if there is none."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\\s]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(authority, r"^.*@|\.?(:[0-9]*)?$", "")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_to) from rows of (list, domain, at, listed).

    ``valid_to`` is exclusive and NULL while the domain stays listed.  Repeats change nothing,
    of entries at the same time a removal wins, and entries without a domain, a time or a
    ``listed`` value are ignored.
    """
    known = (entries.select("list", F.lower(F.trim("domain")).alias("domain"), "at", "listed")
             .filter("domain is not null and at is not null and listed is not null")
             .groupBy("list", "domain", "at").agg(F.bool_and("listed").alias("listed")))
    w = W.Window.partitionBy("list", "domain").orderBy("at")
    changes = known.withColumn("_was", F.lag("listed", 1, False).over(w)).filter("listed != _was")
    return (changes.withColumn("valid_to", F.lead("at").over(w)).filter("listed")
            .select("list", "domain", F.col("at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_by``, the lists in force for its host at the fetch time, and ``blocked``.

    A capture without a readable host or a time is on no list.  Every row is returned, repeats
    included; columns of ``captures`` named like the two new ones are replaced.
    """
    rows = captures.drop("listed_by", "blocked").withColumns({"_host": host_of(F.col(url)), "_at": F.col(fetched_at)})
    parts = F.split("_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    asked = (rows.select("_host", "_at").filter("_host is not null and _at is not null").distinct()
             .withColumn("_domain", F.explode(parents)))
    v = validity(entries)
    found = (asked.join(v, (F.col("_domain") == v["domain"]) & (F.col("_at") >= v["valid_from"])
                        & (v["valid_to"].isNull() | (F.col("_at") < v["valid_to"])))
             .groupBy("_host", "_at").agg(F.sort_array(F.collect_set("list")).alias("listed_by")))
    return (rows.join(found, ["_host", "_at"], "left").drop("_host", "_at")
            .withColumn("listed_by", F.coalesce("listed_by", F.array().cast("array<string>")))
            .withColumn("blocked", F.size("listed_by") > 0))
