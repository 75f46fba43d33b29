"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Words with the same beginning or the same end are laid out as padded matrices
of code points and compared block by block. Two words are one edit apart
exactly if their common beginning and common end together reach the longer
length less one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.store import stored
from timeclock.llm.words import column, stretches, text_blocks

MIN_LENGTH = 5
MIN_COUNT = 3
#: Words compared with each other in one task, unless they are so long that their matrix has more cells.
BLOCK_WORDS = 4096
BLOCK_CELLS = 1 << 24

#: Texts are searched in blocks of about so many bytes.
_SEARCH_BYTES = 4 << 20
#: Pairs of words whose letters are compared at once.
_PAIRS = 1 << 20
#: First byte of all letters from U+00C0 to U+00FF, and of no others.
_LATIN = 0xC3
_ASCII = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])


def letter_runs(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each longest run of A-Z, a-z and U+00C0 to U+00FF in UTF-8 text."""
    latin = raw == _LATIN
    inside = _ASCII[raw] | latin
    inside[1:] |= latin[:-1]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each block of texts."""
    for _, texts in column(batches, "text"):
        for _, block in text_blocks(texts, _SEARCH_BYTES):
            raw = np.frombuffer(b" ".join(block), np.uint8)
            counts = stretches(raw, *letter_runs(raw), lower=True).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], ["word", "n"])


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts (``word``, ``n``) that are long and frequent enough."""
    counted = documents.select("text").where("text is not null").mapInArrow(_count_words, "word string, n long")
    counted = counted.where(F.length("word") >= min_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _matrix(words: list[bytes], width: int) -> np.ndarray:
    return np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of first columns in which each row of ``one`` equals each row of ``other``."""
    same = np.ones((len(one), len(other)), bool)
    common = np.zeros(same.shape, np.int32)
    for a, b in zip(one.T, other.T, strict=True):
        same &= a[:, None] == b
        if not same.any():
            break
        common += same
    return common


def near_in_block(block: pa.Table) -> pa.Table:
    """For each word of two parts with near ones in the other part: their number and the most frequent of them.

    Words share their beginning or their end, as ``at_end`` tells, and at least
    one of a pair has ``longer`` letters. Pairs that share both are left to the
    blocks of equal beginnings.
    """
    width, at_end = block["longer"][0].as_py(), block["at_end"][0].as_py()
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    words = [w.encode("latin-1") for w in block["word"].to_pylist()]
    lengths, part = np.array([len(w) for w in words]), block["part"].to_numpy()
    heads, tails = _matrix(words, width), _matrix([w[::-1] for w in words], width)
    one_part = block["low"][0].as_py() == block["high"][0].as_py()
    size, near, best = max(1, _PAIRS // len(words)), [], []
    for first in range(0, len(words), size):
        rows = slice(first, first + size)
        before, after = _common(heads[rows], heads), _common(tails[rows], tails)
        hit = (before + after >= width - 1) & ((lengths[rows, None] == width) | (lengths == width))
        hit[np.arange(hit.shape[0]), np.arange(first, first + hit.shape[0])] = False
        if at_end:
            hit &= before < width // 2
        if not one_part:
            hit &= part[rows, None] != part
        near.append(hit.sum(axis=1))
        best.append(hit.argmax(axis=1))
    near, best = np.concatenate(near), np.concatenate(best)
    found = np.flatnonzero(near)
    chosen = block.take(best[found])
    return pa.table({"word": block["word"].take(found), "n_near": near[found], "form": chosen["word"], "form_n": chosen["n"]})


def _blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Words dealt out so that every two that are one edit apart meet in exactly one or two blocks.

    One edit leaves the first or the last half of the longer word as it is, so
    words meet by half and longer length. Where many share a half, they are cut into
    parts, each two of which meet.
    """
    length = F.length("word")
    longer = F.explode(F.array(length, length + 1)).alias("longer")
    halves = words.select("word", "n", longer).withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("longer") / 2).cast("int")
    shared = F.when(F.col("at_end"), F.substring("word", length - half + 1, half)).otherwise(F.substring("word", F.lit(1), half))
    entries = halves.withColumn("shared", shared)
    key = ["longer", "at_end", "shared"]
    rows = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.lit(BLOCK_CELLS) / F.col("longer"))))
    sizes = entries.groupBy(key).agg(F.count("*").alias("words"), F.max(length).alias("most")).where("words > 1 and most = longer")
    sizes = sizes.select(*key, F.ceil(F.col("words") / rows).cast("int").alias("parts"))
    dealt = entries.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return dealt.select("word", "n", *key, "part", other).select(
        "word", "n", *key, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, found by doubling the steps taken each time."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The words of all texts with the more frequent word that each is a variant of.

    ``documents`` needs ``text``; other columns are not read. A word is a longest
    run of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Words of at
    least ``min_length`` letters that occur ``min_count`` times or more in all
    texts together take part. Null and empty texts have no words.

    Returns one row for each word: ``word``; ``form``, its most frequent near word
    (of equally frequent ones the first in code-point order), if that is at least
    twice as frequent, else null; ``root``, the end of the chain of forms, or the
    word itself; ``n``; ``n_near``, how many words are near; ``form_n``.
    """
    words = stored(word_counts(documents, min_length, min_count), "words")
    shape = "word string, n_near long, form string, form_n long"
    blocks = _blocks(words, block_words).groupBy("longer", "at_end", "shared", "low", "high")
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = blocks.applyInArrow(near_in_block, shape).groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best"))
    taken = -F.col("best.less") >= 2 * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(taken, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "forms")
    roots = _roots(judged.where("form is not null"))
    found = judged.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
