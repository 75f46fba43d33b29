"""The whole pipeline, judged by what each of its stages promises."""

import corpus_pipeline
from tests.llm.test_decontamination import expected as plain_hits
from tests.llm.test_near_duplicates import shingles
from tests.support import tables_dir
from timeclock.llm import decontamination, near_duplicates, queries, toxicity
from timeclock.sources.tables import table_path


def test_what_the_stages_reject_is_gone(spark):
    folder = tables_dir("sf0.001")
    documents, labels, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels", "benchmark"))
    got = corpus_pipeline.run(spark, folder)
    assert got.columns[: len(documents.columns)] == documents.columns and len(got.columns) > len(documents.columns)
    kept = {r["doc_id"]: r["text"] for r in got.collect()}
    everything = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert kept.items() <= everything.items() and len(kept) > len(everything) / 2

    clean = toxicity.without_toxic(documents, queries.toxicity_model(documents, labels)).select("doc_id").collect()
    assert kept.keys() <= {r[0] for r in clean}
    sets = {i: shingles(text) for i, text in kept.items()}
    assert not [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    for text in kept.values():
        n_words, n_hit, _ = plain_hits(text, items)
        assert n_hit == 0 or 20 * n_hit < n_words


def test_odd_rows_pass_what_rejects_documents(spark):
    folder = tables_dir("sf0.001")
    documents, labels, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels", "benchmark"))
    model = toxicity.train(toxicity.training_rows(documents, labels))
    odd = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (2, "", 0.1), (None, " \n", 0.2)], "doc_id long, text string, toxicity double")
    for reject in (lambda d: toxicity.without_toxic(d, model), near_duplicates.one_of_each, lambda d: decontamination.without_benchmark(d, benchmark)):
        kept = reject(odd)
        assert kept.columns == odd.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))
        assert reject(odd.limit(0)).count() == 0
