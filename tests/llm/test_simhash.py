"""Fingerprints, codeword lists and groups against plain versions that compare everything."""

import random

import numpy as np
import xxhash

from cohortflow.llm import simhash


def plain_print(text):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_matches_plain_version():
    for text in [None, "", " \n", "One", "one TWO", "Äh ÄH äh x y\x0bz", "a b c d e f a b c", "x " * 5000]:
        assert simhash.fingerprint(text) == plain_print(text)


def test_every_close_pair_shares_a_key():
    rnd = random.Random(3)
    base = [rnd.getrandbits(64) for _ in range(3000)]
    near = [b ^ sum(1 << i for i in rnd.sample(range(64), rnd.randint(0, 3))) for b in base]
    at, keys = simhash.bucket_keys(np.array(base + near, np.uint64))
    of = [set() for _ in base + near]
    for i, k in zip(at.tolist(), keys.tolist()):
        of[i].add(k)
    assert all(of[i] & of[i + len(base)] for i in range(len(base)))


def test_groups_match_all_pairs(spark):
    rnd = random.Random(8)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = []
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.choice([1, 3, 40, 200]))
        texts += [" ".join(words)] * rnd.randint(1, 2)
        for _ in range(rnd.randint(0, 4)):
            words = words[:]
            words[rnd.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    texts += [None, "", None, "long " * 30000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [plain_print(t) for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        want = [min(want[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {
        (i, f"{prints[i]:016x}", want[i]) for i in range(len(texts))}
    kept = [r["doc_id"] for r in simhash.keep_one_of_each_group(docs).collect()]
    assert set(kept) == set(want)


def test_large_buckets_are_cut_without_losing_links(spark):
    prints = [(1 << 40) ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(i)]
    df = spark.createDataFrame([(7, p) for p in prints], "k long, m long")

    def pairs(block, part, same):
        m = block["m"].tolist()
        p = part.tolist()
        import pandas as pd
        return pd.DataFrame([(min(m[i], m[j]), max(m[i], m[j])) for i in range(len(m)) for j in range(i)
                             if same or p[i] != p[j]], columns=["a", "b"])

    from cohortflow.llm.blocks import compare_in_buckets
    got = [tuple(r) for r in compare_in_buckets(df, "k", "m", pairs, "a long, b long", limit=20).collect()]
    assert len(got) == len(set(got)) == len(prints) * (len(prints) - 1) // 2


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
