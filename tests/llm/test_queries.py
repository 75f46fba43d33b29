"""The columns that the queries return for whole tables, against plain Python."""

import hashlib
import zlib

import pytest

from tests.llm.test_collocations import expected as plain_phrases
from tests.llm.test_decontamination import expected as plain_hits
from tests.llm.test_fingerprints import plain_fingerprint
from tests.llm.test_near_duplicates import components, expected as plain_groups
from tests.llm.test_personal_data import certain
from tests.llm.test_repeated_phrases import expected as plain_repeats
from tests.llm.test_secrets import known
from tests.support import tables_dir
from timeclock.llm import queries
from timeclock.sources.tables import table_path

FOLDER = tables_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(spark):
    return {r["doc_id"]: r for r in spark.read.parquet(table_path(FOLDER, "documents")).collect()}


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_secrets_found(spark, documents):
    got = {r["doc_id"]: r for r in queries.secrets_found(spark, FOLDER).collect()}
    assert got.keys() == documents.keys()
    for i, row in got.items():
        spans = [(kind, start, end) for start, _, end, kind in known(documents[i]["text"])]
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert row["base_sha256"] == sha256(listed(spans)) and set(listed(spans).split(",")) <= {*row["spans"].split(","), ""}


def test_personal_data_found(spark, documents):
    got = {r["doc_id"]: r for r in queries.personal_data_found(spark, FOLDER).collect()}
    assert got.keys() == documents.keys()
    for i, row in got.items():
        spans = certain(documents[i]["text"])
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert row["base_sha256"] == sha256(listed(spans))


def test_texts_without_repeats(spark, documents):
    want = plain_repeats([(i, r["text"]) for i, r in documents.items()])
    assert rows_of(queries.texts_without_repeats(spark, FOLDER)) == sorted((i, n, gone, sha256(kept)) for i, n, gone, kept in want)


def test_benchmark_contamination(spark, documents):
    items = [tuple(r) for r in spark.read.parquet(table_path(FOLDER, "benchmark")).select("item_id", "text").collect()]
    want = []
    for i, row in documents.items():
        n_words, n_hit, met = plain_hits(row["text"], items)
        want.append((i, n_words, n_hit, len(met), sha256(",".join(met)), n_hit > 0 and 20 * n_hit >= n_words))
    assert rows_of(queries.benchmark_contamination(spark, FOLDER)) == sorted(want)


def test_near_duplicate_groups(spark, documents):
    want = plain_groups([(i, r["text"]) for i, r in documents.items()])
    assert rows_of(queries.near_duplicate_groups(spark, FOLDER)) == sorted((*row, row[0] == row[2]) for row in want)


def test_toxic_documents(spark, documents):
    got = queries.toxic_documents(spark, FOLDER).collect()
    assert {r["doc_id"] for r in got} == documents.keys()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got)


def test_page_texts(spark):
    got = queries.page_texts(spark, FOLDER).collect()
    assert len(got) == spark.read.parquet(table_path(FOLDER, "pages")).count()
    assert all(r["n_chars"] == len(r["text"]) for r in got) and any(r["n_chars"] > 100 for r in got)


def test_phrase_collocations(spark, documents):
    got = [tuple(r) for r in queries.phrase_collocations(spark, FOLDER).orderBy("lang", "rank").collect()]
    assert got == plain_phrases([(r["lang"], r["text"]) for r in documents.values()], 100, 2000)


def test_similar_fingerprints(spark, documents):
    prints = {i: plain_fingerprint(r["text"]) for i, r in documents.items()}
    named = components([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2], prints)
    assert rows_of(queries.similar_fingerprints(spark, FOLDER)) == sorted((i, f"{p:016x}", named[i]) for i, p in prints.items())


def test_shards_and_mix_name_documents(spark, documents):
    assert {r["doc_id"] for r in queries.document_shards(spark, FOLDER).collect()} == documents.keys()
    taken = queries.mixed_sources(spark, FOLDER).collect()
    assert {r["doc_id"] for r in taken} <= documents.keys() and all(r["lang"] == documents[r["doc_id"]]["lang"] for r in taken)
