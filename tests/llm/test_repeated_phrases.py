"""Removed phrases against a plain search of all earlier documents."""

import random

import pytest

from timeclock.llm import repeated_phrases
from timeclock.llm.repeated_phrases import remove_repeated_phrases


def expected(rows):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 12 if doc_id is not None else 0):
            key = tuple(words[i : i + 13])
            first[key] = min(doc_id, first.get(key, doc_id))
    found = []
    for doc_id, text in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 12 if doc_id is not None else 0):
            if first[tuple(words[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        found.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


@pytest.mark.parametrize("group_bytes, phrases", [(1 << 20, 50_000), (3000, 50)])
def test_kept_words_equal_a_plain_search(spark, monkeypatch, group_bytes, phrases):
    monkeypatch.setattr(repeated_phrases, "AUTOMATON_PHRASES", phrases)
    rng = random.Random(7)
    some = lambda n: [rng.choice(["a", "A", "é", "b."]) if rng.random() < 0.2 else f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [some(rng.choice([12, 13, 14, 60])) for _ in range(12)] + [["x"] * 30]
    rows = [(None, None), (1, ""), (2, " \n"), (3, " ".join(passages[3])), (None, " ".join(passages[3])), (3, " ".join(passages[3]))]
    for i in range(250):
        words = some(rng.randrange(30)) + rng.choice(passages) + some(rng.randrange(20)) + rng.choice(passages)[2:]
        rows.append((rng.randrange(-5, 400), rng.choice([" ", "\n\t", "\x0b"]).join(words)))
    rows.append((500, " ".join(some(20_000) + passages[0] + passages[3])))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, group int")
    got = remove_repeated_phrases(documents, group_bytes).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)
    assert remove_repeated_phrases(documents.limit(0)).count() == 0
