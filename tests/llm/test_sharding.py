"""Every shard fits, every row has one shard, and shards are prefixes that don't overlap."""

import random
from collections import Counter

import numpy as np

from timeclock.llm.sharding import assign_shards, write_shards


def test_every_shard_fits_and_every_row_has_one(spark):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randrange(60), 0) for i in range(2000)] + [(77, "copy" * 5, 0)] * 500 + [(None, "none", 0)] * 300
    rows += [(9001, "x" * 5000, 0), (9002, None, 0), (9003, "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard int").cache()
    found = assign_shards(documents, 1000)
    assert found.columns == [*documents.columns, "shard_"]
    got = found.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    filled, counted = Counter(), Counter()
    for r in got:
        assert r["shard_"].n_bytes == len((r.text or "").encode())
        filled[r["shard_"].shard] += r["shard_"].n_bytes
        counted[r["shard_"].shard] += 1
    assert {r["shard_"].shard: (r["shard_"].shard_bytes, r["shard_"].shard_rows) for r in got} == {k: (filled[k], counted[k]) for k in counted}
    assert [k for k in filled if filled[k] > 1000] == [r["shard_"].shard for r in got if r.doc_id == 9001]
    names = sorted(filled)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_shards_are_filled_as_measured_when_the_input_changes_its_order(spark):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    rows = [(i % 3 or None, "x" * (i % 90)) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(shuffled, "doc_id long, text string")
    got = [r["shard"] for r in assign_shards(documents, 1000).collect()]
    filled, counted = Counter(), Counter(s.shard for s in got)
    for s in got:
        filled[s.shard] += s.n_bytes
    assert len(got) == 3000 and max(filled.values()) <= 1000
    assert all((s.shard_bytes, s.shard_rows) == (filled[s.shard], counted[s.shard]) for s in got)


def test_small_and_empty_tables_fill_one_shard_or_none(spark, tmp_path):
    documents = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {r["shard"].shard for r in assign_shards(documents, 1000).collect()} == {""}
    assert assign_shards(documents.limit(0), 1000).count() == 0
    write_shards(documents, str(tmp_path / "out"), 1)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(back.select("doc_id", "text").collect()) == [(1, "a"), (2, "b")]
    assert back.select("shard").distinct().count() == 2
