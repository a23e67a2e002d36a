"""Certain spans against the plain patterns, and additions on made-up texts."""

import random
import re

import numpy as np

from cohortflow.llm import pii, trees

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_certain_spans_match_the_patterns():
    rnd = random.Random(9)
    bits = ["a", "B.c", "@", "@", ".", ".", "1", "255", "256", "0007", " ", "-", "+", "+1 (", ")", "4539578763621486", "é", "x@y.z", "%", "\n", "٣"]
    for _ in range(30000):
        text = "".join(rnd.choices(bits, k=rnd.randrange(14)))
        assert pii.certain_spans(text) == plain_spans(text), text


def test_long_runs_stay_linear():
    assert pii.certain_spans("a" * 2_000_000 + " " + "1" * 2_000_000 + "@" * 100_000) == []


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) != (x[:, 1] > 0.5)).astype(float)
    assert np.mean((trees.fit_boosted(x[:3000], y[:3000]).probability(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_all_rows_and_added_spans(spark):
    rnd = random.Random(2)
    texts = [f"call +1 ({rnd.randrange(100, 999)}) 555-{rnd.randrange(1000, 9999)} or mail a.b{i}@mail.example.com, "
             f"part {rnd.randrange(10**8, 10**9)}" for i in range(400)] + [None, "", "x " * 50000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id 10.0.0.1", 1)], "doc_id long, text string, spans int")
    detector = pii.fit_detector(docs)
    got = {r["doc_id"]: r for r in pii.find_personal_data(docs, detector).collect()}
    assert len(got) == len(texts) + 1 and got[None]["spans"] == "ip:6:14"
    for i, t in enumerate(texts):
        sure = pii.written(plain_spans(t or ""))
        assert set(filter(None, sure.split(","))) <= set(got[i]["spans"].split(","))
        assert got[i]["n_phone"] == got[i]["n_email"] == int(i < 400)
    assert pii.redact("mail x@y.z now", [("email", 5, 10)]) == "mail [email] now"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pii.find_personal_data(docs, pii.fit_detector(docs)).count() == 0


def test_other_spellings_are_found_in_new_texts(spark):
    # all names, addresses and numbers are made up
    rnd = random.Random(6)
    number = lambda: f"{rnd.randrange(200, 999)}-555-{rnd.randrange(1000, 9999)}"
    learn = [f"please call +1-{number()} or mail jo.{rnd.randrange(999)}@mail.example.org today, order {rnd.randrange(10**9, 10**10)} is ready"
             for _ in range(600)] + [f"please mail jo{i} (at) example (dot) org or call {number()}" for i in range(300)]
    detector = pii.fit_detector(spark.createDataFrame(list(enumerate(learn)), "doc_id long, text string"))
    for _ in range(50):
        mail, phone, order = f"ann{rnd.randrange(99)} (at) post (dot) example (dot) com", f"1 {number()}", str(rnd.randrange(10**9, 10**10))
        text = f"please call {phone} or mail {mail} today, order {order} is ready"
        sure, more = detector.spans(text)
        assert not sure and {(k, text[a:b]) for k, a, b in more} == {("phone", phone), ("email", mail)}


def test_time_grows_with_the_text_not_with_its_square():
    """A text with very many made-up addresses and numbers takes seconds."""
    import time
    text = " ".join(f"name{i}@host.example {i % 256}.1.2.3 tel {5550000 + i} 12" for i in range(20_000))
    nothing = pii.fit_boosted(np.zeros((0, len(pii.describe(" 0", 1, 2)))), np.zeros(0))
    began = time.monotonic()
    sure, more = pii.Detector(dict.fromkeys(pii.KINDS, nothing), dict.fromkeys(pii.KINDS, 0.0)).spans(text)
    assert len(sure) == 40_000 and more and time.monotonic() - began < 60
