"""Token ids of a corpus as Huffman-coded files, written in id order and read back.

Writing takes two passes over the ids: documents are tokenized once and staged, the counts
of all ids give one canonical Huffman code whose longest codeword is limited, and the staged
documents are dealt by ranges of their id and coded in blocks of whole documents.

A folder of token files holds three Parquet tables:

* ``codebook``: (token, length) of every id that occurs; the canonical code follows from it.
* ``blocks``: the documents' ids and lengths, the bits of the block, and the bit offset of
  every 128th token.  File order and row order are the order of the documents.
* ``parts``: for each file part, how many tokens come before it.

Blocks are independent of each other.  A reader follows all checkpoints of a block at the
same time, each step decoding one token per checkpoint through a table lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import WordCache, binary_column, runs, text_slices
from cohortflow.session import stage_table

LONGEST_CODE = 18
CHECKPOINT_EVERY = 128
BLOCK_TOKENS = 1 << 20
#: Pieces that a worker remembers from one task to the next.
KEPT_PIECES = 200_000


# ------------------------------------------------------------------ tokenizing

_SPACE = r"\s\p{Z}\x0b\x1c-\x1f\x{85}"
#: A blank before other white space, where a text can't be cut at every blank.
_GAP = f" [{_SPACE}]"
_START = f" ([^{_SPACE}])"
#: A single line break between other characters is always a token of its own.
_LINE = f"([^{_SPACE}])\n([^{_SPACE}])"
#: Between a letter or digit and such a mark a token always ends.
_MARK = r"([0-9A-Za-zÀ-ÖØ-öø-ɏ])([!-&(-/:-@\[-`{-~])"

#: A word of Latin letters is always one token of the pattern.
_WORD = re.compile("\0?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch


class _PieceEncoder(WordCache):
    """Encodes texts piece by piece, each distinct piece once.

    The byte-level pattern never joins a token across a blank that starts a word, across a
    line break or from a word to the mark behind it, so the ids of the pieces between are
    those of the whole text.  Pieces are kept without their blank; those that have none are
    marked by a zero character.
    """

    def __init__(self, path: str, limit: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        pre, n = self.library.pre_tokenizer, self.library.get_vocab_size()
        added = self.library.get_added_tokens_decoder()
        self.splits = (isinstance(pre, pre_tokenizers.ByteLevel) and pre.use_regex and not pre.add_prefix_space
                       and self.library.normalizer is None)
        # added tokens are found before the pattern applies, so texts that hold one are not cut
        self.added = "|".join(["\0", *(re.escape(t.content) for t in added.values())])
        # a character of a byte-level token stands for one byte
        self.bytes = np.array([len(added[i].content.encode()) if i in added else len(self.library.id_to_token(i) or "")
                               for i in range(n)], np.int64)
        self.flat, self.used = np.zeros(1 << 20, np.uint32), 0
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # byte-level models write bytes that can't be printed as characters from 256 on
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.blank = chr(self.letters[ord(" ")])
        super().__init__(self._encode_new, limit)

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _written(self, piece: str) -> str:
        """The piece as the model's vocabulary writes it."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        return text[1:] if piece[0] == "\0" else self.blank + text

    def _store(self, ids: np.ndarray) -> int:
        if self.used + ids.size > self.flat.size:
            self.flat = np.concatenate([self.flat[: self.used], np.zeros(self.used + 2 * ids.size, np.uint32)])
        self.flat[self.used: self.used + ids.size] = ids
        self.used += ids.size
        return self.used - ids.size

    def _store_parts(self, ids: np.ndarray, sizes: Iterable[int]) -> np.ndarray:
        """Start and length in ``flat`` of the ids of neighbouring texts with ``sizes`` bytes."""
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(np.fromiter(sizes, np.int64)), "left") + 1
        starts = np.concatenate([[0], ends[:-1]])
        return np.stack([self._store(ids) + starts, ends - starts], axis=1)

    def shrink(self, size: int) -> None:
        super().shrink(size)
        starts, lengths = self.values.T
        self.flat = self.flat[runs(starts, lengths)]
        self.used = self.flat.size
        self.values = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1)

    def _encode_new(self, pieces: list[str]) -> np.ndarray:
        """Start and length of each piece's ids in ``flat``."""
        out = np.zeros((len(pieces), 2), np.int64)
        words, inner, first, alone = [], [], [], []
        for i, p in enumerate(pieces):
            if _WORD(p):
                words.append(i)
            elif p[:1] != "\0":
                inner.append(i)
            else:
                (alone if len(p) == 1 or p[1].isspace() or p[-1].isspace() else first).append(i)
        # words are one token of the pattern each, so the model takes them as they are
        tokenize, blank = self.library.model.tokenize, self.blank
        for at in range(0, len(words), 20_000):
            part = words[at: at + 20_000]
            texts = [blank + p if p.isascii() and p[0] != "\0" else self._written(p) for p in map(pieces.__getitem__, part)]
            ids = np.array([t.id for text in texts for t in tokenize(text)], np.uint32)
            out[part] = self._store_parts(ids, map(len, texts))
        # other pieces go to the library as one text
        for group, mark in ((inner, " "), (first, "\n")):
            for at in range(0, len(group), 2000):
                part = group[at: at + 2000]
                texts = [mark + pieces[i].removeprefix("\0") for i in part]
                out[part] = self._store_parts(self._library_ids("".join(texts)), (len(t.encode()) for t in texts))
        out[first] += 1, -1  # without the line break before each
        for i in alone:
            ids = self._library_ids(pieces[i][1:])
            out[i] = self._store(ids), ids.size
        return out

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self._library_ids(t) for t in texts.to_pylist()]
        return np.concatenate(found), np.array([f.size for f in found])

    def _cut(self, texts: pa.Array, gaps: bool) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring_regex(texts, _MARK, "\\1 \0\\2")
        marked = pc.replace_substring_regex(marked, _LINE, "\\1 \0\n \0\\2")
        if gaps:
            marked = pc.replace_substring_regex(marked, _START, "\0\0 \0\\1")
        pieces = pc.split_pattern(pc.binary_join_element_wise("\0", marked, ""), "\0\0 \0" if gaps else " ")
        rows = self.rows_of(pieces.flatten())
        starts, lengths = self.values[rows].T
        last = np.cumsum(pc.list_value_length(pieces).to_numpy())
        return self.flat[runs(starts, lengths)], np.diff(np.cumsum(lengths)[last - 1], prepend=0)

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has."""
        texts = pc.fill_null(texts, "")
        kind = np.full(len(texts), 2)
        if self.splits:
            kind = pc.match_substring_regex(texts, _GAP).to_numpy(zero_copy_only=False).astype(int)
            kind[pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False)] = 2
        places = [np.flatnonzero(kind == k) for k in range(3)]
        found = [self._whole(texts.take(pa.array(at))) if k == 2 else self._cut(texts.take(pa.array(at)), k == 1)
                 for k, at in enumerate(places) if at.size]
        if len(found) < 2:
            return found[0] if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        ids, lengths = map(np.concatenate, zip(*found))
        order = np.argsort(np.concatenate(places))
        return ids[runs((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, lengths = self.encode_column(pa.array(texts, pa.string()))
        return np.split(ids, np.cumsum(lengths)[:-1])


@cache
def _encoder(path: str) -> _PieceEncoder:
    return _PieceEncoder(path)


def id_type(tokenizer: str, end_id: int) -> str:
    """Two bytes where the vocabulary allows it, else four."""
    return "<u2" if max(len(_encoder(tokenizer).bytes) - 1, end_id) < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(_id, ids): each text's ids with ``end_id`` behind them, as little-endian integers of type ``id_type``."""
    width = id_type(tokenizer, end_id)

    def run(batches):
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids, lengths = encoder.encode_column(part["_text"])
                ends = np.cumsum(lengths + 1)
                out, is_end = np.full(ids.size + ends.size, end_id, width), np.zeros(ids.size + ends.size, bool)
                is_end[ends - 1] = True
                out[~is_end] = ids
                yield pa.RecordBatch.from_arrays([part["_id"], binary_column(out, ends)], ["_id", "ids"])
        if encoder.index:  # the worker lives on, and other jobs need its memory
            encoder.shrink(KEPT_PIECES)

    return docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).mapInArrow(run, f"_id {docs.schema[id_col].dataType.simpleString()}, ids binary")


# ---------------------------------------------------------------- Huffman code

def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Codeword lengths of least total size with none above ``longest``, by package-merge."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} tokens do not fit codewords of {longest} bits")
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by = np.argsort(both, kind="stable")
        level = both[by]
        is_leaf.append(by < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        chosen = int(leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, codes): tokens sorted by length then id, and their codewords in that order."""
    order = np.lexsort((tokens, lengths))
    size = lengths[order]
    step = np.left_shift(np.int64(1), LONGEST_CODE - size)
    return order, (np.cumsum(step) - step) >> (LONGEST_CODE - size)


class Codebook:
    """Codes and decodes runs of tokens by a canonical code."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order, codes = canonical_codes(tokens, lengths)
        tokens, lengths = tokens[order], lengths[order]
        top = int(tokens.max()) + 1 if tokens.size else 0
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code[tokens], self.length[tokens] = codes, lengths
        spread = 1 << (LONGEST_CODE - lengths)
        self.token_at, self.length_at = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
        self.token_at[: spread.sum()] = np.repeat(tokens, spread)
        self.length_at[: spread.sum()] = np.repeat(lengths, spread)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits, padded so that a reader may look ahead, and the checkpoints' bit offsets."""
        size = self.length[ids]
        ends = np.cumsum(size)
        at = ends - size
        shifted = self.code[ids] << (64 - (at & 31) - size).astype(np.uint64)
        words = (int(ends[-1]) >> 5) + 3
        # codewords share no bit, so sums of the halves put them side by side without loss
        bits = (np.bincount(at >> 5, shifted >> np.uint64(32), words)
                + np.bincount((at >> 5) + 1, shifted & np.uint64(0xFFFFFFFF), words))
        return bits.astype(np.uint64).astype(">u4").tobytes(), at[::CHECKPOINT_EVERY].astype("<u8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, total: int) -> np.ndarray:
        data = np.frombuffer(bits, np.uint8)
        wide = np.frombuffer(bits, ">u4").astype(np.uint64)
        wide = wide[:-1] << np.uint64(32) | wide[1:]
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        out, last = np.empty((CHECKPOINT_EVERY, at.size), np.uint32), 8 * data.size - 64
        for step in range(min(CHECKPOINT_EVERY, total)):
            ahead = wide[at >> 5] >> (64 - LONGEST_CODE - (at & 31)).astype(np.uint64) & np.uint64((1 << LONGEST_CODE) - 1)
            out[step] = self.token_at[ahead]
            at = np.minimum(at + self.length_at[ahead], last)
        return out.T.reshape(-1)[:total]


# ------------------------------------------------------------------------ files

def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text and write the ids to ``path`` in ascending order of ``id_col``.

    A NULL or empty text is coded as the end id alone.  Rows with a NULL id come first, and
    repeated ids are all kept.  Other columns are not read, and an empty table gives empty files.
    """
    spark, width = docs.sparkSession, id_type(tokenizer, end_id)
    staged = stage_table(tokenize(docs, tokenizer, end_id, id_col, text), "token-ids")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                part = np.bincount(np.frombuffer(ids, width))
                if part.size > total.size:
                    part, total = total, part
                total[: part.size] += part
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    # one row for each id of the vocabulary at most
    counts = (staged.select("ids").mapInPandas(count, "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas())
    tokens = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(pd.DataFrame({"token": tokens, "length": lengths}), "token long, length long") \
        .coalesce(1).write.parquet(f"{path}/codebook")

    def encode(batches):
        book, part, start = Codebook(tokens, lengths), TaskContext.get().partitionId(), 0
        ids, texts, waiting = [], [], 0

        def block():
            nonlocal start, ids, texts, waiting
            sizes = [len(t) // int(width[-1]) for t in texts]
            bits, checkpoints = book.encode(np.frombuffer(b"".join(texts), width))
            row = pd.DataFrame({"part": [part], "start": [start], "ids": [ids], "sizes": [sizes],
                                "bits": [bits], "checkpoints": [checkpoints]})
            start, ids, texts, waiting = start + waiting, [], [], 0
            return row

        for batch in batches:
            for i, t in zip(batch["_id"].astype(object), batch["ids"]):
                ids.append(None if pd.isna(i) else i)
                texts.append(t)
                waiting += len(t) // int(width[-1])
                if waiting >= BLOCK_TOKENS:
                    yield block()
        if texts:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    (staged.repartitionByRange("_id").sortWithinPartitions("_id")
     .mapInPandas(encode, f"part int, start long, ids array<{kind}>, sizes array<long>, bits binary, checkpoints binary")
     .write.parquet(f"{path}/blocks"))
    # one row for each file part
    parts = (spark.read.parquet(f"{path}/blocks").select("part", F.expr("aggregate(sizes, 0L, (a, x) -> a + x)").alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").toPandas())
    before = parts["n"].cumsum() - parts["n"]
    spark.createDataFrame(pd.DataFrame({"part": parts["part"], "before": before}), "part int, before long") \
        .coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document: ``start`` counts the tokens of all documents before it."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches):
        code = Codebook(book["token"].to_numpy(np.int64), book["length"].to_numpy(np.int64))
        for batch in batches:
            for r in batch.itertuples():
                ends = np.cumsum(r.sizes)
                ids = code.decode(r.bits, r.checkpoints, int(ends[-1])).astype("<u4")
                starts = ends - r.sizes
                yield pd.DataFrame({"_id": r.ids, "start": r.before + r.start + starts,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    placed = blocks.join(spark.read.parquet(f"{path}/parts"), "part")
    return placed.mapInPandas(decode, f"_id {kind}, start long, ids binary").withColumnRenamed("_id", id_col)
