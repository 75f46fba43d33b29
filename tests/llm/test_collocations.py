"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np

from timeclock.llm.collocations import _frequent_pairs, collocations
from timeclock.session import ensure_checkpoint_dir


def expected(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    inner = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and counts[lang, p[i:j]] == a}
    ranked = defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in inner:
            cuts = [(1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [
        (lang, i, p.decode(), -a, left, right, total[lang], -score)
        for lang in sorted(ranked)
        for i, (score, a, p, left, right) in enumerate(sorted(ranked[lang])[:top], start=1)
    ]


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(6)
    rows = [(None, None), ("en", None), (None, ""), ("en", " .,!\n"), ("", "a b a b a b a b")]
    fixed = ["New York City hall", "naïve 日本 x", "of the", "a a a a a a a", "one.two", "über;Über über"]
    for _ in range(600):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(w + rng.choice(["  ", " ", " ", "\t", ", ", "\r\n"]) for w in words)))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for min_count, top in [(20, 2000), (5, 40)]:
        got = [tuple(r) for r in collocations(documents, min_count, top).orderBy("lang", "rank").collect()]
        assert got == expected(rows, min_count, top) and len(got) > 20


def test_frequent_pairs_are_found_without_a_table_of_all_pairs(spark):
    stored = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(stored.glob("pairs-*"))
    # Seven pairs occur in every text, one in all but one, the others once.
    texts = [("en", f"a b c d e f g h. x{i} y{i} z{i}" + (". k l" if i else "")) for i in range(20)]
    documents = spark.createDataFrame(texts, "lang string, text string").repartition(5)
    assert [int(np.unpackbits(_frequent_pairs(documents, n)).sum()) for n in (19, 20, 21)] == [8, 7, 0]
    assert set(stored.glob("pairs-*")) == before


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
