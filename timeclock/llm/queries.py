"""The operators applied to the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.llm import collocations, decontamination, fingerprints, main_text, mixing, near_duplicates, neighbours
from timeclock.llm import personal_data, repeated_phrases, secrets, sharding, toxicity
from timeclock.sources.tables import table_path

#: Weights of the mix by length of the text, language and source; what isn't listed counts 1.
MIX_WEIGHTS = {("brief",): 1, ("article",): 5, ("long",): 4} | {
    (form, lang): weight for form in ("brief", "article", "long") for lang, weight in {"en": 5, "de": 2, "fr": 2, "es": 2}.items()
}
SHARD_BYTES = 16 << 20


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Four fifths of the corpus' words, mixed by length of the text, language and source, at most two epochs each."""
    words = mixing.count_words(F.col("text"))
    form = F.when(words < 100, "brief").when(words < 1000, "article").otherwise("long")
    return mixing.mix(documents, [form, F.col("lang"), F.col("source")], MIX_WEIGHTS, share=0.8, max_epochs=2)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are left for judging the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model of the labelled documents that aren't held out."""
    return toxicity.train(toxicity.training_rows(documents, labels.where(~held_out(F.col("doc_id")))))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is made of benchmark passages, and of which items."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(documents, _table(spark, tables_dir, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        decontamination.hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(hits).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document is in, and the one document that stands for it."""
    found = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, once for each epoch, with their branch and its budget."""
    found = mixed_documents(_table(spark, tables_dir, "documents"))
    branch = [F.col("mix.path")[i].alias(name) for i, name in enumerate(("form", "lang", "source"))]
    return found.select("doc_id", *branch, "mix.epoch", "mix.n_tokens", "mix.budget")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard that each document goes to, and how full it is."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(documents, SHARD_BYTES).select("doc_id", "shard.*")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by its text alone."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(documents, _table(spark, tables_dir, "labels"))
    score = F.col("toxicity.score")
    found = toxicity.score_toxicity(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all of them are."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    text = F.col("main_text.text")
    return found.select("page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: how much of each certain kind, and where all of it is."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    certain = F.filter("spans", lambda s: s["rank"] < personal_data.CERTAIN)
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what stays."""
    found = repeated_phrases.remove_repeated_phrases(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors nearest to each hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of documents with nearly the same one."""
    found = fingerprints.fingerprint_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
