"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from timeclock.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] for w, vs in near.items() if vs and counts[vs[0]] >= 2 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), counts.get(form.get(w), 0)) for w, n in counts.items())


def misspelt(rng, word):
    i, letter = rng.randrange(len(word)), rng.choice("abéÿÀ")
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])


@pytest.mark.parametrize("block_words", [4096, 7])
def test_forms_equal_a_comparison_of_all_pairs(spark, block_words):
    rng = random.Random(2)
    words = ["house", "mouse", "aaaaa", "aaaaaa", "aaaaaaa", "Straße", "ÉCOLE", "÷÷÷÷÷", "naïveté", "abcde", "four", "b" * 40_000, "b" * 40_001]
    words += ["".join(rng.choices("abc", k=rng.randrange(4, 8))) for _ in range(150)]
    for _ in range(3):
        words += [misspelt(rng, w) for w in rng.sample(words, 60) if len(w) < 50]
    texts = [None, "", "日本語 ĀĀĀĀĀ 12345"]
    texts += [rng.choice([" ", "1", "–", "Ā", "日"]).join([w, w.upper()][: rng.randrange(1, 3)]) for w in words for _ in range(rng.choice([1, 2, 4, 9, 20]))]
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling_variants(documents, block_words=block_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect()) == expected(texts)


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
