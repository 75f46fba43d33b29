"""Fingerprint groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.test_near_duplicates import components, edited
from timeclock.llm.fingerprints import close_rows, fingerprint_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_close_rows_are_those_within_two_bits():
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(900)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for p in prints[:300]]
    want = {(i, j) for i, p in enumerate(prints) for j in range(i + 1, len(prints)) if (p ^ prints[j]).bit_count() <= 2}
    got = {(int(i), int(j)) for i, hits in close_rows(np.array(prints, np.uint64)) for j in hits}
    assert got == want and len(want) > 100


@pytest.mark.parametrize("group_rows", [4096, 16])
def test_groups_equal_a_comparison_of_all_pairs(spark, group_rows):
    rng = random.Random(4)
    texts = [None, "", " \n", "One two", "one  TWO", "Ünï çode ÜNÏ", "a b c", "x"] + ["same text of some words"] * 30
    for n, copies in [(400, 60), (900, 60), (60, 20)]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        texts += [edited(rng, base, rng.randrange(4)) for _ in range(copies)]
    texts.append(" ".join(f"w{i}" for i in range(150_000)))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    named = components(pairs, prints)
    documents = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, print string")
    got = fingerprint_groups(documents, group_rows).collect()
    assert sorted((r.doc_id, r.print % 2**64, r.component_id) for r in got) == sorted((i, prints[i], named[i]) for i in prints)
    assert len(set(named.values())) < len(rows) - 60


def test_rows_without_an_id_and_no_rows(spark):
    documents = spark.createDataFrame([(None, "a b c d"), (4, "A b c d"), (4, "a b c d"), (None, "of its own")], "doc_id long, text string")
    got = fingerprint_groups(documents)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got.collect()) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert fingerprint_groups(documents.limit(0)).count() == 0
