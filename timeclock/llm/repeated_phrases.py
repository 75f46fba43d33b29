"""Remove passages that an earlier document has already.

Documents are dealt out to groups by hash. First all windows of 13 words are
compared by hash across groups, which confirms the recurring ones and the first
document of each. Then each group compiles automata of the recurring phrases
that it holds and streams all its documents through them, which locates every
occurrence. So no automaton has to hold the phrases of the whole corpus.
"""

from __future__ import annotations

import math
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.store import stored
from timeclock.llm.words import SPACED, Words, find_words

WINDOW = 13
GRAM = 5
STRIDE = 4
#: Text of the documents that are handled together.
GROUP_BYTES = 4 << 20
#: Phrases in one automaton; it takes about 1 kB for each.
AUTOMATON_PHRASES = 50_000
#: Least number of parts that window hashes are dealt out to; a power of two.
LEAST_PARTS = 256

_HASHES = "part int, group int, hashes binary, firsts binary"


def _planes(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, all first bytes first: like numbers compress well this way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _windows(words: Words, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct windows by rising hash: hash, a place where it starts, first and last document."""
    hashes, whole = words.grams(WINDOW)
    at = np.flatnonzero(whole & (ids[words.text[: len(hashes)]] != _NO_ID))
    documents = ids[words.text[at]]
    order = np.lexsort((documents, hashes[at]))
    at, documents, hashes = at[order], documents[order], hashes[at][order]
    new = np.append(True, hashes[1:] != hashes[:-1]) if len(hashes) else np.empty(0, bool)
    last = np.append(new[1:], True) if len(hashes) else new
    return hashes[new], at[new], documents[new], documents[last]


_NO_ID = np.iinfo(np.int64).min


def _read(group: pa.Table) -> tuple[np.ndarray, list[bytes], Words]:
    ids = group["doc_id"].fill_null(_NO_ID).to_numpy()
    texts = [(x or "").encode() for x in group["text"].to_pylist()]
    return ids, texts, find_words(texts, SPACED)


def _group_hashes(bits: int):
    def run(group: pa.Table) -> pa.Table:
        """The windows of a group of documents, parted by the first bits of their hash."""
        ids, _, words = _read(group)
        hashes, _, firsts, _ = _windows(words, ids)
        parts, starts = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
        ends = np.append(starts[1:], len(hashes))
        rows = [(_planes(hashes[a:b]), _planes(firsts[a:b])) for a, b in zip(starts, ends, strict=True)]
        return pa.table(
            {
                "part": pa.array(parts.astype(np.int32)),
                "group": pa.array([group["group"][0].as_py()] * len(parts), pa.int32()),
                "hashes": pa.array([r[0] for r in rows], pa.binary()),
                "firsts": pa.array([r[1] for r in rows], pa.binary()),
            }
        )

    return run


def _earlier_elsewhere(part: pa.Table) -> pa.Table:
    """For each group the windows that a document of another group had first, and which one."""
    hashes = [_values(x, np.uint64) for x in part["hashes"].to_pylist()]
    groups = np.repeat(part["group"].to_numpy(), [len(x) for x in hashes])
    firsts = np.concatenate([_values(x, np.int64) for x in part["firsts"].to_pylist()])
    hashes = np.concatenate(hashes)
    order = np.lexsort((firsts, hashes))
    hashes, firsts, groups = hashes[order], firsts[order], groups[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = firsts[new][np.cumsum(new) - 1]
    later = np.flatnonzero(firsts > first)
    later = later[np.argsort(groups[later], kind="stable")]
    owners, starts = np.unique(groups[later], return_index=True)
    rows = [(_planes(hashes[x]), _planes(first[x])) for x in np.split(later, starts[1:])] if len(later) else []
    return pa.table(
        {
            "group": pa.array(owners.astype(np.int32)),
            "hashes": pa.array([r[0] for r in rows], pa.binary()),
            "firsts": pa.array([r[1] for r in rows], pa.binary()),
        }
    )


def automata(words: Words, places: np.ndarray, firsts: np.ndarray):
    """Automata of the phrases at ``places`` with their first documents, and the letters of all words for each.

    Five successive words that are part of a phrase are one letter. Three of
    them, each four words on from the last, spell a phrase of 13 words. A letter
    is written as three digits, as an automaton tries the branches of a node one
    by one. First digits are told apart from others, so a phrase is found only
    where a letter begins.
    """
    grams = words.grams(GRAM)[0]
    for start in range(0, len(places), AUTOMATON_PHRASES):
        some = slice(start, start + AUTOMATON_PHRASES)
        known = np.unique(grams[places[some, None] + np.arange(0, WINDOW - 1, STRIDE)])
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        base = int(len(known) ** (1 / 3)) + 1
        letters = np.stack([at // base**2, at // base % base + base, at % base + base], axis=1) + 1
        letters[known[at] != grams] = 0
        letters = letters.astype(np.uint8)
        automaton = ahocorasick.Automaton()
        for place, first in zip(places[some].tolist(), firsts[some].tolist(), strict=True):
            automaton.add_word(_spelled(letters[place : place + WINDOW - STRIDE : STRIDE]), first)
        automaton.make_automaton()
        yield automaton, letters


def _spelled(letters: np.ndarray) -> str:
    return letters.tobytes().decode("latin-1")


def _without_repeats(documents: pa.Table, earlier: pa.Table) -> pa.Table:
    """The documents of a group without the words of phrases that began in an earlier document."""
    ids, texts, words = _read(documents)
    hashes, places, firsts, lasts = _windows(words, ids)
    if earlier.num_rows:
        known = np.concatenate([_values(x, np.uint64) for x in earlier["hashes"].to_pylist()])
        firsts[np.searchsorted(hashes, known)] = np.concatenate([_values(x, np.int64) for x in earlier["firsts"].to_pylist()])
    recurring = firsts < lasts
    cover = np.zeros(len(words.hashes) + 1, np.int32)
    whole = words.grams(WINDOW)[1]
    for automaton, letters in automata(words, places[recurring], firsts[recurring]):
        for start in range(STRIDE):
            found = np.array(list(automaton.iter(_spelled(letters[start::STRIDE]))), np.int64).reshape(-1, 2)
            at = start + STRIDE * (found[:, 0] // 3 - 2)
            at = at[whole[at] & (found[:, 1] < ids[words.text[at]])]
            cover[at] += 1
            cover[at + WINDOW] -= 1
    kept = np.cumsum(cover)[:-1] == 0
    rows = [b" ".join(compress(text.split(), kept[a:b])) for text, a, b in zip(texts, words.firsts[:-1], words.firsts[1:], strict=True)]
    totals = np.concatenate([[0], np.cumsum(~kept)])[words.firsts]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": pa.array(np.diff(words.firsts), pa.int64()),
            "n_removed": pa.array(np.diff(totals), pa.int64()),
            "kept_text": pa.array(rows, pa.binary()).cast(pa.string()),
        }
    )


def remove_repeated_phrases(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Texts without the phrases of 13 words that also start in a document with a smaller doc_id.

    ``documents`` needs ``doc_id`` (bigint) and ``text``. Words are parted by
    white space and compared as they are. Returns a row for each row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words that stay,
    joined by one space. Null and empty texts have no words. Rows without a
    doc_id neither lose words nor take any from others, and rows that repeat a
    doc_id take none from each other.

    Hashes of 64 bits stand for windows of other groups of documents.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    bits = int(math.log2(LEAST_PARTS)) + max(0, math.ceil(math.log2(max(1, total / (LEAST_PARTS * (8 << 20))))))
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("group")
    dealt = documents.select("doc_id", "text", group)
    hashes = dealt.groupBy("group").applyInArrow(_group_hashes(bits), _HASHES)
    earlier = hashes.groupBy("part").applyInArrow(_earlier_elsewhere, "group int, hashes binary, firsts binary")
    earlier = stored(earlier, "phrases")
    shape = "doc_id long, n_words long, n_removed long, kept_text string"
    return dealt.groupBy("group").cogroup(earlier.groupBy("group")).applyInArrow(_without_repeats, shape)
