"""Find personal data by labelers that vote, weighed without hand-made labels.

Strings that may be personal data are judged by simple labelers: their form, a
gazetteer of codes and domains, the words before them, and what they touch.
Expectation-maximisation estimates from all votes how reliable each labeler is;
its verdicts then train the classifier that decides on each span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.llm.annotate import annotate
from timeclock.llm.store import stored

#: Kinds in the order of results; the first four are certain by their form.
KINDS = ("email", "ip", "card", "phone", "local_phone", "written_email", "national_id")
CERTAIN = 4

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MAYBE = {
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![0-9])"),
    "written_email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?[\[(]at[\])]\s?[A-Za-z0-9-]{1,63}(?:\.|\s?[\[(]dot[\])]\s?)[A-Za-z]{2,}"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
_CUES = re.compile(r"\b(?:call|contact|e-?mail|fax|id|insured|mail|mobile|number|phone|reach|ssn|tel|telephone|write)\W{0,3}(?:\w+\W{1,3})?$", re.I)
_COUNTER_CUES = re.compile(r"\b(?:chapter|invoice|isbn|order|page|pages|part|section|total|version|year|years)\W{0,3}$", re.I)
_COMMON_DOMAINS = re.compile(r"(?:com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu)$", re.I)
#: First digits of area codes and identity numbers that are never given out.
_NOT_ISSUED = ("0000", "000", "666", "9999")
LABELERS = 4


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Mail and network addresses, payment cards and international phone numbers: kind, start, end."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-9:]) <= 255 for x in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def _votes(kind: str, text: str, start: int, end: int) -> int:
    """Votes of the labelers as digits of base 3: 0 against, 1 none, 2 for."""
    found = text[start:end]
    digits = re.sub("[^0-9]", "", found)
    before = text[max(0, start - 40) : start]
    if "email" in kind:
        form, known = 2, 2 if _COMMON_DOMAINS.search(found) else 1
    else:
        grouped = len(set(re.findall("[^0-9()]", found))) == 1
        form = 2 if grouped and 9 <= len(digits) <= 11 else 1 if 7 <= len(digits) <= 12 else 0
        known = 0 if digits.startswith(_NOT_ISSUED) else 2 if digits[:1] == "0" or found[:1] == "(" or kind == "national_id" else 1
    cue = 2 if _CUES.search(before) else 0 if _COUNTER_CUES.search(before) else 1
    touching = text[start - 1 : start] + text[end : end + 1]
    free = 0 if re.search(r"[\w$€£%#=/]", touching) else 1 if touching.strip() else 2
    return form + 3 * known + 9 * cue + 27 * free


def judged_texts(texts: pa.Array) -> list[pa.Array]:
    """Certain spans of each text, and possible ones with the votes on them."""
    certain, possible = [], []
    for text in texts.to_pylist():
        text = text or ""
        spans = certain_spans(text)
        starts = sorted(start for _, start, _ in spans)
        ends = list(accumulate((end for _, end in sorted(x[1:] for x in spans)), max))
        found = []
        for kind, pattern in _MAYBE.items():
            if kind != "written_email" or "at)" in text or "at]" in text:
                found += [(KINDS.index(kind), *m.span(), _votes(kind, text, *m.span())) for m in pattern.finditer(text)]
        free, last = [], 0
        for kind, start, end, votes in sorted(found, key=lambda x: (x[1], -x[0])):
            before = bisect_left(starts, end)
            if start >= last and (not before or ends[before - 1] <= start):
                free.append({"rank": kind, "start": start, "end": end, "votes": votes})
                last = end
        certain.append([{"rank": k, "start": a, "end": b} for k, a, b in spans])
        possible.append(free)
    span = [("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    return [pa.array(certain, pa.list_(pa.struct(span))), pa.array(possible, pa.list_(pa.struct([*span, ("votes", pa.int32())])))]


_SPAN = [T.StructField("rank", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
_JUDGED = T.StructType(
    [
        T.StructField("certain", T.ArrayType(T.StructType(_SPAN))),
        T.StructField("possible", T.ArrayType(T.StructType([*_SPAN, T.StructField("votes", T.IntegerType())]))),
    ]
)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with each row of ``votes`` (0, 1 or 2 by labeler) are personal data.

    Labelers are taken as independent given the truth. The first guess is the
    share of votes in favour, and each is at first believed more than not.
    """
    truth = np.clip((votes.sum(1) + 0.5) / (2 * votes.shape[1] + 1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((truth @ counts + 1) / ((1 - truth) @ counts + 1))
        for labeler in votes.T:
            cast = np.array([[(p * counts)[labeler == v].sum() for v in range(3)] for p in (truth, 1 - truth)])
            cast += np.array([[1, 2, 4], [4, 2, 1]])
            cast /= cast.sum(1, keepdims=True)
            odds = odds + np.log(cast[0] / cast[1])[labeler]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def train_classifier(rows: list[tuple[int, int, int]]) -> list[int]:
    """The codes (kind and votes) of spans that are personal data, from counts of all: kind, votes, count."""
    if not rows:
        return []
    kinds, codes, counts = np.array(rows, float).T
    votes = (codes[:, None] // 3 ** np.arange(LABELERS) % 3).astype(int)
    truth = estimate(votes, counts)
    features = np.concatenate([np.eye(3)[votes].reshape(len(rows), -1), np.eye(len(KINDS))[kinds.astype(int)]], 1)
    weights = np.zeros(features.shape[1])
    share = counts / counts.sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-features @ weights))
        weights -= 2.0 * (features.T @ (share * (guess - truth)) + 1e-4 * weights)
    return [int(k * 3**LABELERS + c) for k, c, z in zip(kinds, codes, features @ weights, strict=True) if z > 0]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in each text, as ``doc_id`` and ``spans`` (``rank``, ``start``, ``end``, ``kind``), a row for each row.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not carried.
    Spans come by kind as in ``KINDS``, then by start; starts and ends count
    characters. Null and empty texts have no spans. The classifier is trained on
    the votes on all texts, of which only counts (at most 81 for a kind) leave
    the executors.
    """
    judged = annotate(documents.select("doc_id", "text"), judged_texts, _JUDGED, "judged").select("doc_id", "judged.*")
    judged = stored(judged, "personal-data")
    counts = judged.select(F.explode("possible").alias("p")).groupBy("p.rank", "p.votes").count()
    accepted = F.array(*[F.lit(code) for code in train_classifier([tuple(r) for r in counts.collect()])]).cast("array<int>")
    chosen = F.filter("possible", lambda p: F.array_contains(accepted, p["rank"] * 3**LABELERS + p["votes"]))
    names = F.array(*map(F.lit, KINDS))
    named = lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), names[s["rank"]].alias("kind"))
    spans = F.concat(F.transform("certain", named), F.transform(chosen, named))
    return judged.select("doc_id", F.array_sort(spans).alias("spans"))
