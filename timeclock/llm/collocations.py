"""Find phrases whose words stand together far more often than chance would have it.

Phrases of all lengths are counted from the longest ones alone. Each word opens
one window, itself and the columns of the words that lead after it, padded where
the piece of text ends. Only whole windows are counted; ROLLUP then drops one
column after another from the end, and what remains are the counts of all
shorter phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclock.llm.store import stored
from timeclock.llm.words import hash_words, mix, stretches, text_blocks
from timeclock.operators.ordering import broadcast_if_small

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Language of texts that have none.
UNDETERMINED = "und"

#: Bits that tell pairs of words that may be frequent: 8 MB for each task, whatever the size of the corpus.
PAIR_BITS = 1 << 26
#: They are found in maps of so many bits. The code of a pair has its map in front, then 32 bits that end in its bit.
_MAP_BITS = 1 << 15
_MAPS = PAIR_BITS // _MAP_BITS

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_PIECE_END = np.array([b in b".,;:!?\x0a\x0b\x0c\x0d" for b in range(256)])
_WORD = np.array([b not in b" \x09" for b in range(256)]) & ~_PIECE_END
#: Texts are searched in blocks of about so many bytes.
_BLOCK_BYTES = 2 << 20


class _Block:
    """The words of some texts of one language: the code of each, whether the next one follows in the same piece, and a hash of both."""

    def __init__(self, texts: list[bytes], lang: str):
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        edges = np.flatnonzero(np.diff(_WORD[raw], prepend=False, append=False))
        starts = edges[::2]
        encoded = stretches(raw, starts, edges[1::2], lower=True).dictionary_encode()
        self.codes, self.words = encoded.indices.to_numpy(), encoded.dictionary
        piece = np.cumsum(_PIECE_END[raw], dtype=np.int32)[starts]
        self.followed = np.append(piece[1:] == piece[:-1], False)
        _, ends, letters = self.words.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(self.words) + 1]
        hashes = hash_words(np.frombuffer(letters, np.uint8), ends[:-1], ends[1:], lower=False)[self.codes]
        self.pairs = mix(hashes ^ np.uint64(zlib.crc32(lang.encode()))) + np.append(hashes[1:], np.uint64(0))
        self.pairs = (mix(self.pairs) % np.uint64(_MAPS << 32)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    for batch in batches:
        langs = batch.column(0).fill_null(UNDETERMINED)
        for lang in langs.unique():
            texts = batch.column(1).filter(pa.compute.equal(langs, lang))
            for _, block in text_blocks(texts, _BLOCK_BYTES):
                found = _Block(block, lang.as_py())
                if len(found.codes):
                    yield lang.as_py(), found


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each pair of words, by map, set for all pairs that occur ``min_count`` times, and few others.

    Nearly all pairs are rare, so they are not counted as rows: each map gets the codes
    of its pairs as packed numbers, and one that stands there often enough is frequent.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            pairs, n = np.unique(block.pairs[block.followed], return_counts=True)
            pairs = np.repeat(pairs, np.minimum(n, min_count))
            bounds = np.searchsorted(pairs, np.arange(_MAPS + 1) << 32)
            offsets, codes = pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(pairs.astype(np.uint32))
            rows = [pa.array(np.arange(_MAPS, dtype=np.int32)), pa.Array.from_buffers(pa.binary(), _MAPS, [None, offsets, codes])]
            yield pa.RecordBatch.from_arrays(rows, ["map", "codes"]).filter(pa.array(np.diff(bounds) > 0))

    def frequent(pairs: pa.Table) -> pa.Table:
        codes = np.sort(np.frombuffer(b"".join(pairs["codes"].to_pylist()), np.uint32))
        often = codes[min_count - 1 :][codes[min_count - 1 :] == codes[: max(0, len(codes) - min_count + 1)]]
        bits = np.zeros(_MAP_BITS, bool)
        bits[often % _MAP_BITS] = True
        return pa.table({"map": pairs["map"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    maps = texts.mapInArrow(packed, "map int, codes binary").groupBy("map").applyInArrow(frequent, "map int, bits binary")
    bits = np.zeros((_MAPS, _MAP_BITS // 8), np.uint8)
    for row in maps.collect():
        bits[row["map"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to five words that occurs ``min_count`` times or more in texts of a language.

    Returns ``lang``, ``words`` (an array) and ``n``; the row without words counts all
    words of the language. A window is also padded before the first pair of words that
    is too rare for a frequent phrase to hold it, so most windows are short.
    """
    texts = documents.select("lang", "text").where("text is not null")
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            place = (block.pairs >> 32) * _MAP_BITS + block.pairs % _MAP_BITS
            goes_on = block.followed & (frequent.value[place >> 3] >> (place & 7) & 1).astype(bool)
            single = np.bincount(block.codes[~goes_on], minlength=len(block.words))
            seen = np.flatnonzero(single)
            opening = np.flatnonzero(goes_on)
            columns, alive = {"w1": block.codes[opening]}, np.ones(len(opening), bool)
            codes, goes_on = np.append(block.codes, [-1] * LONGEST), np.append(goes_on, [False] * LONGEST)
            for lead, name in enumerate(_WORDS[1:], start=1):
                alive = alive & goes_on[opening + lead - 1]
                columns[name] = np.where(alive, codes[opening + lead], -1)
            counted = pa.table(columns).group_by(_WORDS, use_threads=False).aggregate([([], "count_all")])
            codes = [counted[name].to_numpy() for name in _WORDS]
            codes = [np.concatenate([codes[0], seen]), *(np.concatenate([c, np.full(len(seen), -1)]) for c in codes[1:])]
            n = np.concatenate([counted["count_all"].to_numpy(), single[seen]])
            words = [block.words.take(pa.array(c, mask=c < 0)).cast(pa.string()) for c in codes]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *words, pa.array(n, pa.int64())], ["lang", *_WORDS, "n"])

    shape = ", ".join(f"{name} string" for name in ["lang", *_WORDS]) + ", n long"
    longest = stored(texts.mapInArrow(windows, shape).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n")), "windows")
    whole = longest.where(F.col(_WORDS[-1]).isNotNull()).select("lang", F.array(*_WORDS).alias("words"), "n")
    shorter = longest.rollup("lang", *_WORDS[:-1]).agg(F.sum("n").alias("n"), F.grouping_id().alias("dropped"))
    shorter = shorter.withColumn("words", F.array_compact(F.array(*_WORDS[:-1])))
    # Where a column that is not dropped is padded, the sum leaves out longer forms of the phrase.
    full = F.col("dropped") == F.expr(f"shiftleft(1L, {LONGEST - 1} - size(words)) - 1")
    return whole.unionByName(shorter.where(full).select("lang", "words", "n")).where(F.col("n") >= min_count)


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    ``documents`` needs ``lang`` and ``text``; other columns are not read. A null
    language counts as "und", null texts have no words. Texts are cut into pieces
    at . , ; : ! ? and line ends, pieces into words at spaces and tabs; A-Z count as a-z.

    A phrase of two to five words that occurs ``min_count`` times is judged by its
    weakest cut into two parts: its count ``a`` times that of all words ``n``, over
    the counts of both parts, ``l`` and ``r``, in thousandths, is its ``score``. Of equal
    cuts the first counts. Phrases that only ever occur inside one longer phrase are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores
    are ranked by ``a``, then by phrase.
    """
    counted = phrase_counts(documents, min_count).withColumn("phrase", F.array_join("words", " "))
    counted = stored(counted, "phrases")
    size = F.size("words")
    known = counted.where(size > 0).select("lang", "phrase", "n")
    totals = broadcast_if_small(counted.where(size == 0).select("lang", "n"), 1_000_000)
    phrases = counted.where(size > 1).withColumnRenamed("n", "a")

    within = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    longer = phrases.where(size > 2).select("lang", "a", within.alias("inner")).select("lang", "a", F.array_join("inner", " ").alias("phrase"))
    phrases = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("tail"),
    )
    cuts = cuts.join(known.withColumnsRenamed({"phrase": "head", "n": "l"}), ["lang", "head"])
    cuts = cuts.join(known.withColumnsRenamed({"phrase": "tail", "n": "r"}), ["lang", "tail"]).join(totals, "lang")
    wide = {name: f"cast({name} as decimal(20, 0))" for name in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # The best of each part of a language first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
