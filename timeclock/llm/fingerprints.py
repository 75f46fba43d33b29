"""Group near-duplicate documents by 64-bit fingerprints that differ in few bits.

Each bit of a fingerprint is the majority vote of the hashes of the text's
shingles of three words, so texts that share most shingles get fingerprints
that share most bits. Fingerprints are compared bit-sliced: a group is stored
as 64 planes, one bit of all its fingerprints each, and one operation on a plane
updates the distances to 64 of them at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.llm.annotate import annotate
from timeclock.llm.components import connected_components, with_smallest
from timeclock.llm.store import stored
from timeclock.llm.words import text_blocks

SHINGLE = 3
SEED = 42
#: Most bits in which linked fingerprints differ. The counters below tell distances up to this one apart.
RADIUS = 2
#: First bit and number of bits of each band. Fingerprints that differ in two bits are equal in one of three bands.
BANDS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints that are compared with each other in one task, on average.
GROUP_ROWS = 4096

#: Shingles whose bits are added up at once, and fingerprints whose distances are counted at once.
_VOTES = 1 << 16
_ROWS = 512
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)

PRINT = T.StructType([T.StructField("print", T.LongType())])


def fingerprint(text: bytes) -> int:
    """The majority of the hashes of the text's shingles, bit by bit; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    spaced = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    size = min(SHINGLE, len(words))
    starts = np.concatenate([[0], gaps + 1])[: len(words) - size + 1]
    ends = np.concatenate([gaps, [len(spaced)]])[size - 1 :]
    votes = np.zeros(64, np.int64)
    for first in range(0, len(starts), _VOTES):
        places = zip(starts[first : first + _VOTES].tolist(), ends[first : first + _VOTES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(spaced[a:b], SEED) for a, b in places], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(texts: pa.Array) -> list[pa.Array]:
    found = [fingerprint(text) for _, block in text_blocks(texts) for text in block]
    return [pa.array(np.array(found, np.uint64).view(np.int64))]


def _sliced(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, padded with zeros."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view("<u8")


def close_rows(prints: np.ndarray):
    """For each fingerprint that has any, the later ones within the radius.

    Two planes at a time are added to a counter of ones and twos for every pair,
    carries saved until both are in; a third difference marks a pair as far.
    Fingerprints all of whose pairs are far are abandoned.
    """
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = _sliced(bits.T)
    flips = np.where(bits.astype(bool), _ALL, np.uint64(0))
    for first in range(0, len(prints), _ROWS):
        rows, word = np.arange(first, min(first + _ROWS, len(prints))), first // 64
        others = np.arange(word * 64, planes.shape[1] * 64)
        far = _sliced((others <= rows[:, None]) | (others >= len(prints)))
        ones, twos = np.zeros_like(far), np.zeros_like(far)
        for k in range(0, 64, 2):
            one = planes[k, word:] ^ flips[rows, k, None]
            two = planes[k + 1, word:] ^ flips[rows, k + 1, None]
            half = ones ^ one
            carry = (ones & one) | (half & two)
            ones = half ^ two
            far |= twos & carry
            twos ^= carry
            far |= ones & twos
            if k % 8 == 6:
                near = (far != _ALL).any(axis=1)
                if not near.all():
                    rows, far, ones, twos = rows[near], far[near], ones[near], twos[near]
                if not len(rows):
                    break
        close = np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little")
        for row, hits in zip(rows, close, strict=True):
            yield row, np.flatnonzero(hits) + word * 64


def links_within(group: pa.Table) -> pa.Table:
    """Link each fingerprint of a group to the first one that it is connected with."""
    prints = group["print"].to_numpy()
    root = np.arange(len(prints))
    for row, hits in close_rows(prints.view(np.uint64)):
        joined = np.unique(np.append(root[hits], root[row]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return pa.table({"a": prints[linked], "b": prints[root[linked]]})


def _groups(prints: DataFrame, group_rows: int) -> DataFrame:
    """Fingerprints dealt out so that any two within the radius meet in a group.

    A group has a band and its leading bits in common; the more fingerprints
    there are, the more bits. Groups that are still large are cut into parts, each
    two of which meet.
    """
    wanted = max(0, math.ceil(math.log2(max(1, prints.count()) / group_rows)))
    keys = []
    for band, (first, size) in enumerate(BANDS):
        bits = min(wanted, size)
        leading = F.shiftrightunsigned("print", first + size - bits).bitwiseAND(F.lit((1 << bits) - 1))
        keys.append(F.struct(F.lit(band).alias("band"), leading.alias("leading")))
    entries = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    parts = F.ceil(F.count("*") / (2 * group_rows)).cast("int")
    sizes = entries.groupBy("band", "leading").agg(F.count("*").alias("rows"), parts.alias("parts")).where("rows > 1")
    part = F.pmod(F.xxhash64("print", "band"), "parts").cast("int")
    dealt = entries.join(sizes, ["band", "leading"]).withColumn("part", part)
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    pair = F.explode(others).alias("other")
    return dealt.select("print", "band", "leading", "part", pair).select(
        "print", "band", "leading", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )


def fingerprint_groups(documents: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Groups of documents that are linked by fingerprints differing in at most two bits.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns a row for each row: ``doc_id``, ``print`` (the fingerprint as a signed
    number) and ``component_id``, the smallest doc_id reachable over links.

    A-Z count as a-z and words are parted by white space. A text of fewer than
    three words is one shingle. Null texts and texts without words have
    fingerprint 0 and are linked like all others. Rows without a doc_id join
    groups, but never name them; a group of only such rows has no component_id.

    Equal fingerprints are compared once, so copies cost nothing.
    """
    signed = annotate(documents.select("doc_id", "text"), fingerprints, PRINT, "signature").select("doc_id", "signature.print")
    signed = stored(signed, "fingerprints")
    prints = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    groups = _groups(prints.select("print"), group_rows).groupBy("band", "leading", "low", "high")
    linked = connected_components(groups.applyInArrow(links_within, "a long, b long"))
    rooted = prints.join(linked, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    rooted = stored(rooted, "rooted")
    named = with_smallest(rooted, "root", "first_id", "component_id").select("print", "component_id")
    return signed.join(named, "print").select("doc_id", "print", "component_id")
