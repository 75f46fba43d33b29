"""Benchmark passages found in documents, against a plain search of every window."""

import random
import re

import pytest

from timeclock.llm.decontamination import benchmark_hits, hit_words, is_contaminated, without_benchmark


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    words, hit, met = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                met.add("" if item is None else str(item))
    return len(words), len(hit), sorted(met)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_hits_equal_a_plain_search(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = ["Ab", "b", "ç", "d1", "été", "F", "gg", "h"] + [f"w{i}" for i in range(60)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 3, 12, 13, 14, 40])))) for i in range(2, 25)]
    items += [(None, " ".join(some(20))), (2, " ".join(some(15))), (30, None), (31, "... "), (32, items[5][1])]
    rows = [(1, None), (2, ""), (3, " .-! "), (None, items[0][1]), (4, items[3][1].upper())]
    for i in range(80):
        item = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(len(item) + 1)
        rows.append((i // 2 + 5, rng.choice([" ", ", ", "\n"]).join(some(rng.randrange(40)) + item[cut // 3 :] + some(rng.randrange(30)))))
    rows.append((99, " ".join(some(30_000) + items[3][1].split())))
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    found = benchmark_hits(documents, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "n_words", "benchmark_hits"]
    hits = found["benchmark_hits"]
    got = found.select("doc_id", "text", hits["n_words"], hit_words(hits), hits["items"]).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(map(tuple, got), key=key) == sorted(((*r, *expected(r[1], items)) for r in rows), key=key)


def test_a_twentieth_of_the_words_makes_a_document_contaminated(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [item + " x" * 247, item + " x" * 248, item, "x"]
    documents = spark.createDataFrame(list(enumerate(texts)), "benchmark_hits long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r[0] for r in kept.collect()) == [1, 3]
    assert without_benchmark(documents, benchmark.limit(0)).count() == 4
    assert without_benchmark(documents.limit(0), benchmark).count() == 0
    found = benchmark_hits(documents, benchmark, "found")
    assert found.where(is_contaminated(found["found"])).count() == 2
