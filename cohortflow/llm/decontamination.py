"""Find benchmark items in texts by latent semantic retrieval, then check word order and answer.

Texts are compared with items in a small space learned by a randomised singular value
decomposition of TF-IDF passages.  The passages are those of all texts and all items; items
are weighted so that the space keeps what tells them apart.  A passage's latent
vector is a sum over its words, so running sums give every window of a text at little cost.
Windows that point the same way as an item are candidates.  A space tells only so many items
apart, so a large benchmark is dealt to several spaces, a few of them searched in each pass.

A candidate counts if most of the item's words occur in it in the same order (longest common
subsequence), or a long excerpt of it word for word.  A looser match, as paraphrases give, also needs the item's answer: its
``answer`` if the benchmark has one, else its last sentence.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import WordCache, binary_column, text_slices
from cohortflow.session import stage_table

TERMS = 1 << 14
#: Dimensions of the latent space: enough to tell all items apart, within these bounds.
RANK = (64, 256)
#: Items that share a space at most.  With more, each would keep too little of itself to be recognised.
GROUP = 240
#: Spaces searched in one pass over the texts, which bounds what a task holds.
TOGETHER = 4
PASSAGE = 48
#: Random directions that the passages of all texts are projected on, which bounds how many of their own the space keeps.
DIRECTIONS = 64
LEAST_COSINE = 0.4
VERBATIM, PARAPHRASE = 0.75, 0.5
#: Words in a row that count as a copied excerpt, however long the item is.
EXCERPT = 13
#: Items with fewer words than this occur in ordinary texts and are left out.
LEAST_WORDS = 6
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _ids(words: list[str]) -> np.ndarray:
    """A checksum for each word without its case and punctuation; 0 for bare punctuation."""
    return np.array([zlib.crc32((w if w.isalnum() else _EDGES.sub("", w)).encode("utf-8", "surrogatepass")) for w in words], np.int64)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """What makes up a CRC-32: a constant for each length, and a part for each byte by its distance from the end."""
    whole = np.array([zlib.crc32(bytes(n)) for n in range(LONGEST + 1)], np.uint32)
    parts = [zlib.crc32(bytes([b]).lower() + bytes(n)) ^ zlib.crc32(bytes(n + 1)) for n in range(LONGEST) for b in range(256)]
    return whole, np.array(parts, np.uint32)


#: Bytes of the longest words whose checksums are put together from tables; a power of two.
LONGEST = 64
_LENGTHS, _PARTS = _byte_tables()
_IN_WORDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_checksums(words: pa.StringArray, others: WordCache, size: int = 1 << 13) -> np.ndarray:
    """``_ids`` of a column of words, worked out on their bytes, ``size`` words at a time.

    ``others`` gives those of long words and of words with characters other than ASCII and the letters from À to ÿ.
    """
    out, rest = np.zeros(len(words), np.int64), [np.zeros(0, np.int64)]
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets or b"", np.int32)[words.offset: words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    for at in range(0, len(words), size):
        bounds = offsets[at: at + size + 1]
        chars, bounds = data[bounds[0]: bounds[-1]], bounds - bounds[0]
        starts, ends, other = bounds[:-1].copy(), bounds[1:].copy(), np.zeros(len(bounds) - 1, bool)
        if not len(chars):
            continue
        wide = np.flatnonzero(chars >= 128)
        if len(wide):  # the letters from À to ÿ are C3 and a second byte, which is 32 less in capitals
            chars = chars.copy()
            second = wide[chars[wide] == 0xC3] + 1
            byte = chars[second]
            letter = (byte != 0x97) & (byte != 0xB7)
            chars[second] = np.where(letter & (byte < 0x9F), byte + 32, byte)
            strange = np.ones(len(wide), bool)
            known = np.searchsorted(wide, second[letter])
            strange[known] = strange[known - 1] = False
            other[np.searchsorted(ends, wide[strange], "right")] = True
        edged = np.flatnonzero(~(_IN_WORDS[chars.take(starts, mode="clip")] & _IN_WORDS[chars[ends - 1]]))
        if len(edged):
            held = np.append(np.flatnonzero(_IN_WORDS.take(chars)), len(chars))
            first, last = np.searchsorted(held, starts[edged]), np.searchsorted(held, ends[edged])
            starts[edged], ends[edged] = held[first], np.where(last > first, held[last - 1] + 1, held[first])
        other |= ends - starts > LONGEST
        cells = np.repeat(ends - 1, np.diff(bounds)) - np.arange(len(chars), dtype=np.int32)
        cells = (cells & (LONGEST - 1)) << 8 | chars
        sums = np.zeros(len(chars) + 1, np.uint32)
        np.bitwise_xor.accumulate(_PARTS.take(cells), out=sums[1:])
        out[at: at + size] = sums[ends] ^ sums[starts] ^ _LENGTHS.take(ends - starts, mode="clip")
        rest.append(at + np.flatnonzero(other))
    rest = np.concatenate(rest)
    if len(rest):
        rows = others.rows_of(words.take(pa.array(rest)))
        out[rest] = others.values[rows]
    return out


def word_ids(text: str | None) -> np.ndarray:
    ids = _ids((text or "").lower().split())
    return ids[ids != 0]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return int(row[-1])


def common_run(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest stretch that both hold without a gap."""
    row, longest = np.zeros(len(b) + 1, np.int64), 0
    for x in a:
        row[1:] = np.where(b == x, row[:-1] + 1, 0)
        longest = max(longest, int(row.max()))
    return longest


@dataclass
class Item:
    item_id: object
    words: np.ndarray
    answer: np.ndarray


def read_items(benchmark: DataFrame, id_col: str = "item_id", text: str = "text") -> list[Item]:
    """The items with enough words.  A benchmark is a stated set of questions, not corpus data."""
    out = []
    for r in benchmark.collect():
        words = word_ids(r[text])
        sentences = [w for w in (word_ids(s) for s in re.split(r"[.?!]\s", r[text] or "")) if len(w)]
        answer = word_ids(r["answer"]) if "answer" in benchmark.columns and r["answer"] else sentences[-1] if sentences else words
        if len(words) >= LEAST_WORDS:
            out.append(Item(r[id_col], words, answer))
    return sorted(out, key=lambda i: (i.item_id is None, i.item_id or 0, i.words.tobytes()))


def split_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(_id, words): each whole text's word checksums in order, written once for the passes that read them."""
    def split(batches):
        cache = WordCache(lambda words: _ids([w.lower() for w in words]))
        for batch in batches:
            for part in text_slices(batch, "_text", 4_000_000):
                words = pc.utf8_split_whitespace(pc.fill_null(part["_text"], ""))
                ids = word_checksums(words.flatten(), cache)
                ends = np.cumsum(pc.list_value_length(words).to_numpy())
                kept = np.concatenate([[0], np.cumsum(ids != 0)])
                yield pa.RecordBatch.from_arrays([part["_id"], binary_column(ids[ids != 0].astype("<u4"), kept[ends])], ["_id", "words"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    return stage_table(texts.mapInArrow(split, f"_id {docs.schema[id_col].dataType.simpleString()}, words binary"), "text-words")


def word_batches(column: pd.Series, size: int = 32_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, words, lengths) of neighbouring texts with about ``size`` words: the words in one array, and each text's number."""
    lengths = np.fromiter(map(len, column), np.int64, len(column)) // 4
    cuts = (np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(column)]):
        if lengths[a:b].any():
            yield a, np.frombuffer(b"".join(column.iloc[a:b]), "<u4").astype(np.int64), lengths[a:b]


def add_document_counts(column: pd.Series, total: np.ndarray) -> None:
    """Add to ``total`` in how many of these texts each hashed term occurs, and their number."""
    for _, words, lengths in word_batches(column):
        held = np.unique(np.repeat(np.arange(len(lengths)) * TERMS, lengths) + words % TERMS)
        total[:TERMS] += np.bincount(held % TERMS, minlength=TERMS)
    total[TERMS] += len(column)


def document_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts each hashed term occurs, over all texts; the last value is their number."""
    def count(batches):
        total = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            add_document_counts(batch["words"], total)
        yield pd.DataFrame({"term": np.arange(TERMS + 1), "n": total})

    rows = texts.select("words").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(TERMS + 1, np.int64)
    out[rows["term"]] = rows["n"]
    return out


def passage_image(words: np.ndarray, begins: np.ndarray, start: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A'(AR) for the TF-IDF passages A, which begin at ``begins`` in ``words``, and the random matrix R = ``start``."""
    out, terms, ends = np.zeros_like(start), words % TERMS, np.append(begins[1:], len(words)).astype(int)
    column = np.zeros(TERMS, np.int64)
    for at in range(0, len(begins), 30):  # few passages hold few terms, so their part of A is small and dense
        lengths = ends[at: at + 30] - begins[at: at + 30]
        near = terms[begins[at]: begins[at] + lengths.sum()]
        held = np.flatnonzero(np.bincount(near, minlength=TERMS))
        column[held] = np.arange(len(held))
        cells = np.repeat(np.arange(len(lengths)) * len(held), lengths) + column[near]
        part = np.bincount(cells, minlength=len(lengths) * len(held)).reshape(len(lengths), -1) * idf[held]
        part = (part / np.linalg.norm(part, axis=1, keepdims=True)).astype(start.dtype)
        out[held] += part.T @ (part @ start[held])
    return out


def corpus_image(texts: DataFrame, start: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """``passage_image`` of the passages of all texts, summed up by the tasks.

    The tasks project passages on a few of the random directions.  These give the leading part
    of A'A, and that its product with all of them.
    """
    few = np.ascontiguousarray(start[:, :DIRECTIONS])

    def sketch(batches):
        total = np.zeros_like(few, np.float64)
        for batch in batches:
            for _, words, lengths in word_batches(batch["words"]):
                place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                total += passage_image(words, np.flatnonzero(place % PASSAGE == 0), few, idf)
        for at in range(0, TERMS, 64):
            yield pd.DataFrame({"at": [at], "part": [total[at: at + 64].astype("<f4").tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, "<f4").astype(float) for p in parts["part"])
        return pd.DataFrame({"at": parts["at"].iloc[:1], "part": [total.astype("<f4").tobytes()]})

    parts = (texts.select("words").mapInPandas(sketch, "at int, part binary")
             .groupBy("at").applyInPandas(add, "at int, part binary").toPandas().sort_values("at"))
    image = np.frombuffer(b"".join(parts["part"]), "<f4").reshape(few.shape) if len(parts) else np.zeros_like(few)
    if not image.any():
        return np.zeros_like(start)
    inner = few.T.astype(float) @ image
    inner, axes = np.linalg.eigh((inner + inner.T) / 2)
    keep = inner > 1e-6 * inner.max()
    half = (image @ (axes[:, keep] / np.sqrt(inner[keep]))).astype(np.float32)
    return half @ (half.T @ start)


def latent_space(corpus: np.ndarray, items: list[Item], start: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the corpus' and the items' passages, one row for each term.

    They follow from the image A'(AR) and R'A'AR without another pass over the corpus.  The
    large matrices are in single precision and spread out a slice at a time, as this runs on
    the driver.
    """
    lengths = np.array([len(i.words) for i in items])
    total = passage_image(np.concatenate([i.words for i in items]), np.cumsum(lengths) - lengths, start, idf)
    if corpus.any():
        total *= np.float32(4 * max(1.0, np.abs(corpus).sum(dtype=float) / np.abs(total).sum(dtype=float)))
        total += corpus
    slices = [slice(at, at + 1024) for at in range(0, TERMS, 1024)]
    inner = sum(start[s].T.astype(float) @ total[s] for s in slices)
    inner, axes = np.linalg.eigh((inner + inner.T) / 2)
    keep = inner > 1e-9 * inner.max()
    turn = axes[:, keep] / np.sqrt(inner[keep])
    squares, axes = np.linalg.eigh(sum((part := total[s] @ turn).T @ part for s in slices))
    lead = np.argsort(-squares)[:rank]
    lead = lead[squares[lead] > 1e-12 * squares.max()]
    turn = turn @ (axes[:, lead] / np.sqrt(squares[lead]))
    return np.concatenate([(total[s] @ turn).astype(np.float32) for s in slices])


class ItemSearch:
    """Finds promising windows for the items of one latent space.

    A window's product with an item is the sum of its words' products, so these are worked out
    once for each term.  Windows begin and end between blocks of a few words.
    """

    def __init__(self, items: list[Item], space: np.ndarray, idf: np.ndarray):
        self.items = sorted(items, key=lambda i: len(i.words))
        goals = np.zeros((len(items), space.shape[1]), np.float32)
        for i, item in enumerate(self.items):
            weights = idf[item.words % TERMS]
            goals[i] = weights @ space[item.words % TERMS] / np.linalg.norm(weights)
        goals /= np.maximum(np.linalg.norm(goals, axis=1, keepdims=True), 1e-9)
        # the last column sums up to a window's squared length, the last row fills up the last block
        self.products = np.zeros((TERMS + 1, len(items) + 1), np.float32)
        np.matmul(space, goals.T, out=self.products[:-1, :-1])
        self.products[:-1, :-1] *= idf[:, None]
        self.products[:-1, -1] = idf ** 2
        # windows come in lengths a factor of 1.6 apart, each serving the items up to its length
        size_class = np.ceil(np.log([len(i.words) for i in self.items]) / np.log(1.6)).astype(int)
        classes, first = np.unique(size_class, return_index=True)
        sizes = (1.6 ** classes).astype(int)
        self.block = int(np.clip(sizes[0] // 3, 1, 4))
        self.classes = list(zip(sizes.tolist(), first.tolist(), [*first[1:].tolist(), len(items)]))

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, int, Item, float]]:
        """(start, end, item, cosine) of windows that point the same way as an item."""
        blocks = -(-len(words) // self.block)
        terms = np.full(blocks * self.block, TERMS)
        terms[: len(words)] = words % TERMS
        held = np.empty((blocks, self.products.shape[1]), np.float32)
        for at in range(0, blocks, 200):  # a small part stays in the processor's cache while it is summed up
            part, near = held[at: at + 200], terms[at * self.block: (at + 200) * self.block]
            part[:] = self.products[near[:: self.block]]
            for k in range(1, self.block):
                part += self.products[near[k:: self.block]]
        for size, lo, hi in self.classes:
            # a window is a few strides of blocks long, so strides are summed up once and serve several windows
            stride = max(1, size // 3 // self.block)
            span = -(-size // (stride * self.block))
            whole = blocks // stride
            parts = held[: whole * stride].reshape(whole, stride, -1)
            items, squares = parts[:, :, lo:hi].sum(axis=1), parts[:, :, -1].sum(axis=1)
            if blocks % stride:
                rest = held[whole * stride:].sum(axis=0, keepdims=True)
                items, squares = np.concatenate([items, rest[:, lo:hi]]), np.append(squares, rest[0, -1])
            count = max(1, len(items) - span + 1)
            near = items[:count].copy()
            length = squares[:count].copy()
            for k in range(1, min(span, len(items))):
                near += items[k: k + count]
                length += squares[k: k + count]
            length = np.sqrt(np.maximum(length, 1e-9))
            for hit in np.flatnonzero(near >= LEAST_COSINE * length[:, None]).tolist():
                w, i = divmod(hit, hi - lo)
                at = w * stride * self.block
                yield at, min(len(words), at + span * stride * self.block), self.items[lo + i], float(near[w, i] / length[w])


def matched_share(item: Item, near: np.ndarray) -> float:
    """Share of the item's words that occur in order, or 0 if the text may well be another one."""
    size = len(item.words)
    if sum(map(set(near.tolist()).__contains__, item.words.tolist())) < min(PARAPHRASE * size, EXCERPT):
        return 0.0
    share = common_subsequence(item.words, near) / size
    answered = share >= PARAPHRASE and common_subsequence(item.answer, near) >= 0.8 * len(item.answer)
    return share if share >= VERBATIM or answered or (share * size >= EXCERPT and common_run(item.words, near) >= EXCERPT) else 0.0


def searcher(searches: list[ItemSearch]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function for ``mapInPandas`` that finds the items in batches of ids and words."""
    def run(batches):
        for batch in batches:
            ids = batch["_id"].to_numpy()
            for at, words, lengths in word_batches(batch["words"]):
                of = np.repeat(np.arange(len(lengths)), lengths)
                for search in searches:
                    best: dict[tuple[int, int], tuple[float, float, object]] = {}
                    for a, b, item, cosine in search.windows(words):
                        half = (b - a) // 2
                        a, b = max(0, a - half), min(len(words), b + half)
                        for d in range(of[a], of[b - 1] + 1):  # a window may touch several short texts
                            if share := matched_share(item, words[a:b][of[a:b] == d]):
                                best[d, id(item)] = max(best.get((d, id(item)), (0.0, 0.0, None)), (share, cosine, item.item_id), key=lambda x: x[:2])
                    if best:
                        yield pd.DataFrame([(ids[at + d], name, cosine, share) for (d, _), (share, cosine, name) in best.items()],
                                           columns=["_id", "item_id", "cosine", "matched"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, item_id, cosine, matched) of every text and item found in it; ``matched`` is the share of its words in order.

    Every text is searched whole.  Items of fewer than LEAST_WORDS words are left out, as they
    occur in ordinary texts.  NULL and empty texts and items match nothing, and repeated
    texts are reported as often as they occur.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"_id {kind}, item_id {item_kind}, cosine double, matched double"
    items = read_items(benchmark)
    if not items:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("_id", id_col)
    texts = split_words(docs, id_col, text)
    counts = document_counts(texts)
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01
    spaces = math.ceil(len(items) / GROUP)
    groups = [items[k::spaces] for k in range(spaces)]
    rank = int(np.clip(len(groups[0]) + 16, *RANK))
    start = np.random.default_rng(1).standard_normal((TERMS, rank + 16), np.float32)
    corpus = corpus_image(texts, start, idf)
    searches = [ItemSearch(g, latent_space(corpus, g, start, idf, rank), idf) for g in groups]
    found = [texts.mapInPandas(searcher(searches[k: k + TOGETHER]), schema) for k in range(0, spaces, TOGETHER)]
    return reduce(DataFrame.union, found).withColumnRenamed("_id", id_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; rows with a NULL id stay."""
    return docs.join(find_leaks(docs, benchmark, id_col, text).select(id_col).distinct(), id_col, "left_anti")
