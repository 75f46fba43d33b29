"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from timeclock.llm.components import connected_components, with_smallest
from timeclock.llm.near_duplicates import near_duplicates, one_of_each


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(rows):
    sets = {i: shingles(text) for i, text in rows}
    ids = sorted(sets)
    pairs = [
        (a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return {(i, len(sets[i]), c) for i, c in components(pairs, ids).items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("group_rows", [128, 8])
def test_groups_equal_a_comparison_of_all_pairs(spark, group_rows):
    rng = random.Random(5)
    texts = [None, "", " \n", None, "One two", "one  TWO", "one two three", "a b c d e", "a b c d e f"]
    for n, copies, edits in [(60, 12, 2), (200, 40, 6), (200, 20, 9), (20, 8, 1), (9, 6, 1)]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        texts += [edited(rng, base, rng.randrange(edits + 1)) for _ in range(copies)] + [" ".join(base)] * 5
    texts.append(" ".join(f"w{i}" for i in range(60_000)))
    texts.append(texts[-1] + " end")
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, component_id string, root int")
    got = near_duplicates(documents, group_rows).select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (3, text + " more"), (None, text), (7, "other"), (7, "another"), (None, None), (None, None), (8, ""), (7, "other")]
    rows += [(None, "no id")] * 3 + [(None, "nor here"), (None, "NOR here")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, text_key int")
    kept = one_of_each(documents)
    assert kept.columns == documents.columns
    got = sorted((r.doc_id, r.text and r.text.lower()) for r in kept.collect() if r.text is not None and r.doc_id is not None)
    assert got == [(3, text + " more"), (7, "another"), (7, "other"), (8, "")]
    assert sorted(str(r.text).lower() for r in kept.where("doc_id is null").collect()) == ["no id", "none", "none", "nor here"]
    assert one_of_each(documents.limit(0)).count() == 0


def test_components_of_paths_and_hubs(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(500, 500)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    names = {n: rng.randrange(10**9) for p in pairs for n in p}
    links = [(names[a], names[b]) for a, b in pairs]
    found = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long"))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {tuple(r) for r in found.collect()} == {x for x in components(links, names.values()).items() if x[0] in linked}


def test_links_of_a_hub_are_dealt_out(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    links = spark.range(1, 100_001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = with_smallest(links, "a", "b", "least").where("least = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 4 and sum(r[1] for r in rows) == 100_000 and max(r[1] for r in rows) < 50_000


def test_smallest_of_odd_rows(spark):
    rows = [(1, None), (1, 5), (1, 3), (1, 3), (2, None), (None, 7)]
    found = with_smallest(spark.createDataFrame(rows, "k long, v long"), "k", "v", "least")
    assert sorted(found.collect(), key=str) == sorted([(1, None, 3), (1, 5, 3), (1, 3, 3), (1, 3, 3), (2, None, None)], key=str)
