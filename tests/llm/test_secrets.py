"""The forest on findings invented for the test; none of the secrets is real."""

import random

from cohortflow.llm import secrets


def test_secrets_are_told_from_digests(spark):
    rnd = random.Random(3)
    hexa = lambda n: "".join(rnd.choices("0123456789abcdef", k=n))
    findings = [row for _ in range(200) for row in [('token = "', hexa(40), '"', True), ("commit ", hexa(40), " by", False),
                                                    ("see ", f"docs/page-{rnd.randrange(99)}/index.html", " for", False)]]
    forest = secrets.train(spark.createDataFrame(findings + [(None, "x", "", True)], "before string, candidate string, after string, is_secret boolean"))
    docs = [(1, f'in it a token = "{hexa(40)}" was left'), (2, f"fixed in commit {hexa(40)} by me"), (3, None), (4, ""), (5, "ordinaryverylongword " * 5000)]
    got = secrets.scan(spark.createDataFrame(docs, "doc_id long, text string"), forest).collect()
    assert [(r["doc_id"], r["start"], r["end"]) for r in got] == [(1, 17, 57)]


def test_no_findings_reject_everything(spark):
    none = spark.createDataFrame([], "before string, candidate string, after string, is_secret boolean")
    docs = spark.createDataFrame([(1, 'key = "0123456789abcdef01"')], "doc_id long, text string")
    assert secrets.scan(docs, secrets.train(none)).count() == 0


def test_short_passwords_and_words_of_the_corpus(spark):
    rnd = random.Random(4)
    mixed = lambda n: "".join(rnd.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n))
    plain = ["harbour", "winter", "letters", "gardens", "Required", "optional"]
    texts = spark.createDataFrame([(i, " ".join(plain)) for i in range(3)] + [(4, "hapax"), (5, None), (6, "")], "doc_id long, text string")
    words = secrets.corpus_words(texts)
    assert words == {w.lower() for w in plain}
    assert secrets.coverage("WinterGardens9xq", words) == 13 / 16 and secrets.coverage("x9", words) == 0
    findings = [row for _ in range(150) for row in [("password = ", mixed(10), "\n", True), ("the key: ", rnd.choice(plain), " is", False),
                                                    ("id ", "-".join(rnd.choices(plain, k=3)) + "-7", " is", False)]]
    detector = secrets.train(spark.createDataFrame(findings, "before string, candidate string, after string, is_secret boolean"), words)
    docs = [(1, f"password = {mixed(9)}\n"), (2, "password = optional\n"), (2, "id winter-letters-gardens-7 is"), (3, f"pass {mixed(9)}")]
    got = secrets.scan(spark.createDataFrame(docs, "doc_id long, text string"), detector).collect()
    assert [(r["doc_id"], r["start"], r["end"]) for r in got] == [(1, 11, 20)]


def test_named_values_and_long_runs_do_not_overlap():
    text = 'token = "0123456789abcdef01", see 0123456789abcdefXY and a: b, pwd=abc123!x'
    assert [text[a:b] for a, b in secrets.candidates(text)] == ["0123456789abcdef01", "0123456789abcdefXY", "abc123!x"]
