"""Token files against the tokenizer's own output, and the code against its bounds."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortflow.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts():
    rnd = random.Random(4)
    bits = [" ", " ", "  ", "\n", "\t", " ", "　", "a", "it's", "42", "...", "é", "word", "<|endoftext|>", "'ll", "\r\n", "日本", "🙂"]
    texts = ["".join(rnd.choices(bits, k=rnd.randrange(30))) for _ in range(3000)]
    library = Tokenizer.from_file(PATH)
    got = tf._PieceEncoder(PATH).encode(texts)
    assert [g.tolist() for g in got] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n", [1, 2, 3, 500, 3000])
def test_code_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, 20000), n) * 3 - 1
    tokens, counts = np.unique(ids, return_counts=True)
    lengths = tf.code_lengths(counts)
    assert lengths.max() <= tf.LONGEST_CODE and (0.5 ** lengths).sum() <= 1
    share = counts / counts.sum()
    assert (share * lengths).sum() <= max(1, -(share * np.log2(share)).sum() + 1)
    book = tf.Codebook(tokens, lengths)
    for part in (ids, ids[:1], ids[:128], ids[:129]):
        assert (book.decode(*book.encode(part), len(part)) == part).all()


def test_limit_holds_for_steep_counts():
    counts = 2 ** np.arange(40, dtype=np.int64)
    lengths = tf.code_lengths(counts, 8)
    assert lengths.max() == 8 and (0.5 ** lengths).sum() == 1


def test_files_return_every_document(spark, scratch):
    texts = {9: "Hello world, it's 5", 3: None, 5: "", 4: "long text " * 40000, 12: "a\n b", None: "no id"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(12, "a\n b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    tf.write_token_files(docs, f"{scratch}/t", PATH, end_id=2)
    got = sorted(tf.read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    library, start = Tokenizer.from_file(PATH), 0
    assert [r["doc_id"] for r in got] == [None, 3, 4, 5, 9, 12, 12]
    for r in got:
        want = np.array([*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert r["start"] == start and zlib.crc32(r["ids"]) == zlib.crc32(want)
        start += len(want) // 4


def test_empty_table(spark, scratch):
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/e", PATH, end_id=2)
    assert tf.read_token_files(spark, f"{scratch}/e").count() == 0


def test_a_word_is_encoded_once_whatever_stands_around_it():
    words, marks = ["word%s" % c for c in "abcdefgh"], [",", ".", "!", "?", ";", "$$$", ")\n", ".\nNext"]
    texts = [f"{m} ".join(words) + m for m in marks]
    encoder, library = tf._PieceEncoder(PATH), Tokenizer.from_file(PATH)
    assert [g.tolist() for g in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encoder.index) < 3 * len(words)  # not every word with every mark


def test_texts_cut_at_marks_and_lines_give_the_ids_of_whole_texts():
    rnd = random.Random(5)
    bits = [" ", " ", "\n", "Word", "word", "x", ".", ",", "'", "\"", "_", "5", "é", "\x1c", "\x85", "\0", "<|", "’"]
    texts = ["".join(rnd.choices(bits, k=rnd.randrange(30))) for _ in range(3000)]
    library = Tokenizer.from_file(PATH)
    for part in (texts, [t.replace("\0", "") for t in texts]):
        assert [g.tolist() for g in tf._PieceEncoder(PATH).encode(part)] == [library.encode(t, add_special_tokens=False).ids for t in part]
