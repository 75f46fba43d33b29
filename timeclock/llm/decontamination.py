"""Find benchmark passages in training documents by winnowed fingerprints.

Every window of 13 words is stood for by its smallest hash of five words. Two
equal windows have the same smallest hash, so a join on these fingerprints
meets every shared window; a met fingerprint is then extended to whole windows
and only equal ones count. Neighbouring windows mostly share their smallest
hash, which keeps the fingerprints few.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.llm.annotate import annotate, free_name
from timeclock.llm.store import stored
from timeclock.llm.words import ALPHANUMERIC, Words, find_words, gram_hashes, gram_hashes_at, text_blocks

WINDOW = 13
GRAM = 5
#: Benchmark text indexed at once; a larger benchmark is compared block by block.
BLOCK_BYTES = 16 << 20

SPANS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of ``GRAM`` words in the window from each word on."""
    grams = gram_hashes(hashes, GRAM)
    n = len(hashes) - WINDOW + 1
    least = grams[:n].copy()
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return least


class HashSet:
    """Membership of many 64-bit hashes in a fixed set; a bit table turns most away."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        bits = max(16, math.ceil(math.log2(len(self.values) + 1)) + 4)
        self.mask = np.uint64((1 << bits) - 1)
        self.table = np.zeros(1 << bits, bool)
        self.table[(self.values & self.mask).astype(np.int64)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that are in the set."""
        if not len(self.values):
            return np.empty(0, np.int64)
        maybe = np.flatnonzero(self.table[(hashes & self.mask).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.values, hashes[maybe]), len(self.values) - 1)
        return maybe[self.values[at] == hashes[maybe]]


@dataclass
class Windows:
    """Benchmark windows of one length, by hash, with the items that hold each."""

    size: int
    known: HashSet
    starts: np.ndarray  # of each hash in items, and the end
    items: np.ndarray


class BenchmarkIndex:
    """Fingerprints and windows of one block of benchmark items."""

    def __init__(self, rows: list[tuple[str, str]]):
        self.ids = sorted({item for item, _ in rows})
        number = {item: i for i, item in enumerate(self.ids)}
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        marks = [np.empty(0, np.uint64)]
        for item, text in rows:
            hashes = find_words([text.encode()], ALPHANUMERIC, lower=True).hashes
            if len(hashes):
                size = min(WINDOW, len(hashes))
                windows = gram_hashes(hashes, size)
                found.setdefault(size, []).append((windows, np.full(len(windows), number[item])))
                if size == WINDOW:
                    marks.append(fingerprints(hashes))
        self.marks = HashSet(np.concatenate(marks))
        self.windows = []
        for size, parts in found.items():
            hashes, items = (np.concatenate(x) for x in zip(*parts, strict=True))
            pairs = np.unique(np.rec.fromarrays([hashes, items]))
            known = HashSet(pairs.f0)
            starts = np.searchsorted(pairs.f0, known.values)
            self.windows.append(Windows(size, known, np.append(starts, len(pairs)), np.asarray(pairs.f1)))

    def matches(self, words: Words):
        """For each length its windows, the words where one of them starts, and which it is."""
        n = len(words.hashes)
        for windows in self.windows:
            size = windows.size
            if n < size:
                continue
            if size == WINDOW:
                at = self.marks.holds(fingerprints(words.hashes))
                hashes = gram_hashes_at(words.hashes, at, size)
            else:  # a whole item shorter than a window has no fingerprint that is sure to be met
                at, hashes = np.arange(n - size + 1), gram_hashes(words.hashes, size)
            if not len(at):
                continue
            same = windows.known.holds(hashes)
            at, hashes = at[same], hashes[same]
            inside = words.text[at] == words.text[at + size - 1]
            yield windows, at[inside], np.searchsorted(windows.known.values, hashes[inside])


def compare(texts: pa.Array, index: BenchmarkIndex) -> list[pa.Array]:
    """Word count, stretches of hit words and item ids of each text."""
    counts, hits, items = [], [], []
    for _, block in text_blocks(texts):
        words = find_words(block, ALPHANUMERIC, lower=True)
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        pairs = []
        for windows, at, which in index.matches(words):
            np.add.at(cover, at, 1)
            np.add.at(cover, at + windows.size, -1)
            for text, w in np.unique(np.stack([words.text[at], which], 1), axis=0):
                pairs += [(text, i) for i in windows.items[windows.starts[w] : windows.starts[w + 1]]]
        counts.append(np.diff(words.firsts))
        block_hits: list[list] = [[] for _ in block]
        # a stretch also ends where its text does
        covered = np.cumsum(cover)[:-1] > 0
        for text in np.unique(words.text[covered]):
            first, end = words.firsts[text], words.firsts[text + 1]
            edges = np.flatnonzero(np.diff(covered[first:end], prepend=False, append=False))
            block_hits[text] = edges.reshape(-1, 2).tolist()
        block_items: list[set] = [set() for _ in block]
        for text, item in pairs:
            block_items[text].add(index.ids[item])
        hits += block_hits
        items += [sorted(x) for x in block_items]
    n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
    return [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))]


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, name: str = "benchmark_hits", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Documents with the benchmark passages that they hold.

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Words are letters, digits and characters beyond ASCII, with A-Z as a-z. A
    passage is 13 successive words of an item, or a whole shorter item.

    Adds the struct ``name``: ``n_words``, ``hits`` (stretches of hit words,
    from the first to past the last, merged where they overlap or touch) and
    ``items`` (ids of items met, as sorted strings). Null and empty texts have
    no words and no hits; items without words are never met, those without an
    id count as id ''. Rows of one item id count as one item. Repeated
    documents each get their own result, and other columns stay as they are.

    Only an index of at most ``block_bytes`` of benchmark text is sent to the
    executors at once; a larger benchmark is compared in several passes.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text <> ''")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    block_of = F.pmod(F.xxhash64("item"), F.lit(blocks))
    part = free_name(documents, "benchmark_part")
    found = None
    for k in range(blocks):
        index = documents.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in items.where(block_of == k).collect()]))
        step = documents if found is None else found
        now = annotate(step, lambda texts, index=index: compare(texts, index.value), SPANS, name if found is None else part)
        if found is not None:
            now = now.withColumn(name, _joined(F.col(name), F.col(part))).drop(part)
        found = now if blocks == 1 else stored(now, "benchmark-hits")
    return found


def _joined(a, b):
    """Hits and items of two blocks of the benchmark as one."""
    spans = F.array_sort(F.concat(a["hits"], b["hits"]))
    merged = F.aggregate(
        spans,
        F.array().cast("array<array<bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(2)) >= s[0]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.array(
                        F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(1)),
                        F.greatest(F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(2)), s[1]),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return F.struct(a["n_words"].alias("n_words"), merged.alias("hits"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def hit_words(found) -> F.Column:
    """Number of words inside the hits."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])


def is_contaminated(found, least_share: int = 20) -> F.Column:
    """Whether at least one word in ``least_share`` is part of a benchmark passage."""
    return (hit_words(found) > 0) & (hit_words(found) * least_share >= found["n_words"])


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns.

    Null and empty texts have no words and stay. Repeated rows stay or go
    together, and without benchmark items everything stays.
    """
    name = free_name(documents, "benchmark_hits")
    found = benchmark_hits(documents, benchmark, name)
    return found.where(~is_contaminated(F.col(name))).select(documents.columns)
