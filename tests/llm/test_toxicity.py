"""Held-out accuracy on made-up insults, and results for odd rows."""

import random

from timeclock.llm.toxicity import score_toxicity, train, training_rows, without_toxic


def test_single_terms_and_pairs_are_learned(spark):
    """'grobak' is always an insult; 'zonk' is one only next to the made-up group 'velkans'."""
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 40, 300]))]
        own = rng.choice([["grobak"], ["Grobakos"], ["zonk", "velkans"], ["zonk"], ["velkans"], [], [], []])
        for word in own:
            words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), int(len(own) == 2 or own[:1] in (["grobak"], ["Grobakos"]))))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(labelled.where("doc_id % 3 > 0"))
    scored = score_toxicity(labelled.where("doc_id % 3 = 0"), model)
    got = scored.selectExpr("toxic", "int(toxicity.score >= 0.7)").collect()
    assert sum(a == b for a, b in got) >= 0.98 * len(got)

    odd = spark.createDataFrame([(1, None, 1.0), (None, "", 1.0), (1, "x grobak " * 9000, 1.0)], "doc_id long, text string, toxicity double")
    assert score_toxicity(odd, model, "found").where("found.score between 0 and 1").count() == 3
    kept = without_toxic(odd, model)
    assert kept.columns == odd.columns and kept.count() == 2
    assert score_toxicity(odd.limit(0), model).count() == 0
    unsure = train(labelled.limit(0))
    assert score_toxicity(odd, unsure, "found").where("found.score < 0.7").count() == 3


def test_pairs_of_terms_that_are_neutral_alone(spark):
    """Each of four made-up words is in half of the texts of either label; only who meets whom tells."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        verb, group = rng.choice(["zonk", "plim"]), rng.choice(["velkans", "morrin"])
        words = [f"w{rng.randrange(400)}" for _ in range(20)] + [verb, group]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int((verb == "zonk") == (group == "velkans"))))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(labelled.where("doc_id % 3 = 0"), train(labelled.where("doc_id % 3 > 0")))
    got = scored.selectExpr("toxic", "int(toxicity.score >= 0.5)").collect()
    assert sum(a == b for a, b in got) >= 0.95 * len(got)


def test_training_rows_are_bounded_and_take_the_highest_label(spark):
    documents = spark.createDataFrame([(i, f"t{i}") for i in range(50)] + [(None, "none"), (3, "t3")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(40)] + [(3, 1), (4, None), (None, 1), (90, 1)], "doc_id long, toxic int")
    rows = {tuple(r) for r in training_rows(documents, labels).collect()}
    assert rows == {(int(i == 3), f"t{i}") for i in range(40)}
    assert training_rows(documents.where("doc_id <> 3"), labels, 10).count() in (9, 10)
