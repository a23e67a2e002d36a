"""Captures against a plain walk over the list entries."""

import random
from datetime import datetime, timedelta

from cohortflow.llm import url_filter


def test_every_capture_matches_a_plain_walk(spark):
    rnd = random.Random(4)
    day = lambda: datetime(2020, 1, 1) + timedelta(days=rnd.randrange(60))
    domains = ["a.com", "b.a.com", "c.b.a.com", "d.org", "com"]
    entries = [(rnd.choice("xy"), rnd.choice(domains), day(), rnd.random() < 0.6) for _ in range(60)]
    entries += [entries[0], ("x", None, day(), True), ("x", "d.org", None, True)]
    urls = ["http://c.b.a.com/p", "https://U:p@B.a.com:80?q", "ftp://d.org.", "//no", "", None, "http://other.net/a.com"]
    hosts = ["c.b.a.com", "b.a.com", "d.org", None, None, None, "other.net"]
    rows = [(i % 90, *p, day() if i else None, "old") for i in range(400) for p in [rnd.choice(list(zip(urls, hosts)))]]
    got = url_filter.judge_captures(spark.createDataFrame(rows, "id long, url string, host string, fetched_at timestamp, blocked string"),
                                    spark.createDataFrame(entries, "list string, domain string, at timestamp, listed boolean")).collect()
    want = []
    for i, url, host, at, _ in rows:
        on = set()
        for name in "xy":
            for d in domains:
                if host and at and (host == d or host.endswith("." + d)):
                    past = [(e[2], not e[3]) for e in entries if e[:2] == (name, d) and e[2] and e[2] <= at]
                    if past and not max(past)[1]:
                        on.add(name)
        want.append((i, url, host, at, sorted(on), bool(on)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
