"""Budgets and documents of a mix, against a plain water-filling and running sums."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from timeclock.llm.mixing import mix, spread_budget


def filled(budget, children):
    """Budget of each child (capacity, weight): equal per weight, none above its capacity."""
    given, left = {}, {k: v for k, v in children.items() if v[1] > 0}
    while left:
        level = budget / sum(w for _, w in left.values())
        full = {k: c for k, (c, w) in left.items() if c <= level * w + 1e-9}
        if not full:
            return given | {k: level * w for k, (_, w) in left.items()}
        given |= full
        budget -= sum(full.values())
        left = {k: v for k, v in left.items() if k not in full}
    return given


def budgets(leaves, weights, budget, prefix=()):
    children = defaultdict(float)
    for path, capacity in leaves.items():
        if path[: len(prefix)] == prefix and all(weights.get(path[:n], 1) > 0 for n in range(1, len(path) + 1)):
            children[path[: len(prefix) + 1]] += capacity
    given = filled(budget, {k: (c, weights.get(k, 1)) for k, c in children.items()})
    if all(k in leaves for k in children):
        return given
    return {k: v for child, part in given.items() for k, v in budgets(leaves, weights, part, child).items()}


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9, 1.0, 3.0])
def test_shortages_go_to_siblings_before_ancestors(spark, share):
    rng = random.Random(share)
    leaves = {(a, b, c): rng.choice([1, 10, 1000]) * rng.randrange(1, 9) for a in "xyz" for b in "de" for c in "123"}
    weights = {("x",): 5, ("y",): 0.5, ("x", "d"): 3, ("z", "e", "1"): 0, ("z", "e", "2"): 7}
    table = spark.createDataFrame([(list(k), v) for k, v in leaves.items()], "path array<string>, capacity long")
    total = sum(leaves.values()) * share
    got = {tuple(r.path): r.budget for r in spread_budget(table, 3, weights, total).collect()}
    assert got == pytest.approx(budgets(leaves, weights, total))


def test_each_leaf_gives_its_budget_in_whole_epochs_and_a_prefix(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 30)), rng.choice("aaaaab"), rng.choice(["s", None])) for i in range(3000)]
    rows += [(None, "x y", "a", "s")] * 3 + [(5000, None, "a", "s"), (5001, "", "c", "s"), (7, "again", "a", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, leaf string, mix string")
    found = mix(documents, [F.col("leaf"), F.col("mix")], {("b",): 4}, share=0.9, max_epochs=3, seed=1)
    assert found.columns == [*documents.columns, "mix_"]
    taken, longest = defaultdict(int), max(len(r[1] or "") for r in rows)
    copies, budget = Counter(), {}
    for r in found.collect():
        leaf = tuple(r["mix_"].path)
        assert leaf == (r.leaf, r.mix or "") and r["mix_"].n_tokens == len((r.text or "").split())
        taken[leaf] += r["mix_"].n_tokens
        budget[leaf] = r["mix_"].budget
        copies[leaf, r.doc_id, r["mix_"].epoch] += 1
    assert set(taken) == {("a", "s"), ("a", ""), ("b", "s"), ("b", "")}
    for leaf in taken:
        assert 0 <= taken[leaf] - budget[leaf] + 1e-6 <= longest
    assert max(e for _, _, e in copies) <= 3
    assert mix(documents.limit(0), [F.col("leaf")], {}, share=1.0).count() == 0


def test_a_seed_changes_the_order_and_repeats_it(spark):
    documents = spark.createDataFrame([(i, "a b c") for i in range(2000)], "doc_id long, text string")
    ids = lambda seed: {r.doc_id for r in mix(documents, [F.lit("x")], {}, share=0.5, seed=seed).collect()}
    assert ids(1) == ids(1) and len(ids(1)) == 1000 and ids(1) != ids(2)
