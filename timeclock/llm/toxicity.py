"""Score texts for toxicity with a factorization machine over hashed terms.

Each text is the set of its terms: whole words and their beginnings, hashed
into buckets. A factorization machine weighs single terms and, by a short
vector for each, all pairs of them, so that an insult next to the mention of a
group can count more than both alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.llm.annotate import annotate, free_name
from timeclock.llm.store import stored
from timeclock.llm.words import ALPHANUMERIC, distinct_per_text, find_words, hash_words, text_blocks

BUCKETS = 1 << 20
#: Bytes of a word's beginnings that are terms of their own.
PREFIXES = (4, 5, 6)
#: Labelled texts that the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Terms that tell the labels apart best by themselves, and as many of the most common others,
#: which get a weight if they tell in a pair.
TERMS = 2048
#: Deviance from which a pair tells more than its terms do. Chance alone rarely gives 35 among all
#: pairs, but near copies among the texts repeat their evidence.
PAIR_DEVIANCE = 60
FACTORS = 4


def hashed_terms(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text, and the text of each."""
    words = find_words(block, ALPHANUMERIC, lower=True)
    raw = np.frombuffer(words.data, np.uint8)
    hashes, texts = [words.hashes], [words.text]
    for size in PREFIXES:
        long = np.flatnonzero(words.ends - words.starts > size)
        hashes.append(hash_words(raw, words.starts[long], words.ends[long], True, size) + np.uint64(size))
        texts.append(words.text[long])
    return distinct_per_text((np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(texts))


@dataclass
class Model:
    """Weights of the chosen terms; row 0 belongs to all other terms and is zero."""

    place: np.ndarray  # row of each bucket
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of ``n`` texts is toxic, from its terms."""
        rows = self.place[terms]
        known = rows > 0
        rows, texts = rows[known], texts[known]
        total = self.bias + np.bincount(texts, self.weights[rows], n)
        for f in range(self.factors.shape[1]):
            values = self.factors[rows, f]
            total += (np.bincount(texts, values, n) ** 2 - np.bincount(texts, values**2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(buckets: np.ndarray, examples: list[np.ndarray], labels: np.ndarray, steps: int = 3000, seed: int = 0) -> Model:
    """Fit a model to examples, each the indexes of its terms in ``buckets``, by adaptive gradient steps."""
    rng = np.random.default_rng(seed)
    place = np.zeros(BUCKETS, np.int32)
    place[buckets] = np.arange(1, len(buckets) + 1)
    n = len(buckets) + 1
    weights, factors = np.zeros(n), rng.normal(0, 0.01, (n, FACTORS))
    factors[0] = 0
    share = np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    seen_w, seen_v, seen_b = np.full(n, 1e-6), np.full((n, FACTORS), 1e-6), 1e-6
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels != 1)
    for _ in range(steps if len(toxic) and len(clean) else 0):
        batch = np.concatenate([rng.choice(toxic, 32), rng.choice(clean, 32)])
        x = np.zeros((len(batch), n), np.float32)
        for i, k in enumerate(batch):
            x[i, examples[k] + 1] = 1
        sums = x @ factors
        total = bias + x @ weights + ((sums**2).sum(1) - x @ (factors**2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[batch]) / len(batch)
        slope = x.T @ error
        by_factor = x.T @ (error[:, None] * sums) - factors * slope[:, None] + 1e-5 * factors
        slope = slope + 1e-6 * weights
        seen_b += error.sum() ** 2
        seen_w += slope**2
        seen_v += by_factor**2
        bias -= 0.2 * error.sum() / seen_b**0.5
        weights -= 0.5 * slope / seen_w**0.5
        factors -= 0.02 * by_factor / seen_v**0.5
    return Model(place, bias, weights, factors)


def telling_in_pairs(examples: list[np.ndarray], labels: np.ndarray, known: int, terms: int) -> np.ndarray:
    """Those of the terms from ``known`` on that change, next to some other term, what that term tells.

    Texts with both terms of a pair are toxic more or less often than the odds
    of the single terms, multiplied, let expect.
    """
    both = np.zeros((2, terms - known, terms), np.float32)
    for label in (0, 1):
        rows = np.flatnonzero(labels == label)
        for first in range(0, len(rows), 1024):
            x = np.zeros((min(1024, len(rows) - first), terms), np.float32)
            for i, k in enumerate(rows[first : first + 1024]):
                x[i, examples[k]] = 1
            both[label] += x[:, known:].T @ x
    single = np.stack([np.bincount(np.concatenate([[], *[examples[k] for k in np.flatnonzero(labels == y)]]).astype(int), minlength=terms) for y in (0, 1)])
    odds = np.log((single[1] + 0.5) / (single[0] + 0.5)).astype(np.float32)
    overall = np.float32(np.log(((labels == 1).sum() + 0.5) / ((labels != 1).sum() + 0.5)))
    found = np.zeros(terms - known, bool)
    for i in range(terms - known):
        clean, toxic = both[:, i]
        share = 1 / (1 + np.exp(overall - odds[known + i] - odds))
        n = np.maximum(clean + toxic, 1)
        gain = toxic * np.log(np.maximum(toxic, 1) / (n * share)) + clean * np.log(np.maximum(clean, 1) / (n * (1 - share)))
        gain[known + i] = 0
        found[i] = 2 * gain.max() > PAIR_DEVIANCE
    return known + np.flatnonzero(found)


def training_rows(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``max_rows`` labelled ids (``doc_id``, ``toxic`` 0 or 1), chosen by a hash of the id.

    Of several labels the highest counts. Their number is bounded, so the labels
    go to the documents and no text is moved to find its label.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_rows)
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")


def _terms_by_label(batches):
    """Texts with each term bucket, by label."""
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        counts = np.zeros((2, BUCKETS), np.int64)
        for first, block in text_blocks(batch.column(1)):
            terms, texts = hashed_terms(block)
            toxic = labels[first + texts] == 1
            counts[1] += np.bincount(terms[toxic], minlength=BUCKETS)
            counts[0] += np.bincount(terms[~toxic], minlength=BUCKETS)
        seen = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts[:, seen])], ["term", "clean", "toxic"])


def train(rows: DataFrame) -> Model:
    """Fit a model to labelled texts (``text``, ``toxic`` 0 or 1), whose number the caller bounds.

    Of their terms the driver gets only the ``TERMS`` that differ most between the
    labels and as many of the most common others, and of each text only which of
    these it has. Common terms are kept if they tell in pairs.
    """
    rows = rows.select("toxic", "text")
    counts = rows.mapInArrow(_terms_by_label, "term long, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = float(sizes.get(0, 0)), float(sizes.get(1, 0))
    seen = F.col("clean") + F.col("toxic")
    gap = F.col("toxic") * (clean - F.col("clean")) - F.col("clean") * (toxic - F.col("toxic"))
    spread = seen * (clean + toxic - seen) * clean * toxic
    chi = (clean + toxic) * gap * gap / F.greatest(spread, F.lit(1.0))
    terms = counts.select("term", chi.alias("chi"), (seen * (clean + toxic - seen)).alias("parted"))
    terms = stored(terms, "terms")
    telling = terms.where("chi > 10").orderBy(F.desc("chi"), "term").limit(TERMS)
    common = terms.where("parted > 0").orderBy(F.desc("parted"), "term").limit(TERMS)
    alone = [r[0] for r in telling.collect()]
    buckets = np.array(list(dict.fromkeys(alone + [r[0] for r in common.collect()])), np.int64)
    place = np.full(BUCKETS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))

    def known_terms(batches):
        for batch in batches:
            found = []
            for _, block in text_blocks(batch.column(1)):
                terms, texts = hashed_terms(block)
                terms, texts = place[terms][place[terms] >= 0], texts[place[terms] >= 0]
                found += np.split(terms, np.searchsorted(texts, np.arange(1, len(block))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "terms"])

    examples = rows.mapInArrow(known_terms, "toxic int, terms array<int>").toArrow()
    labels = examples["toxic"].to_numpy()
    found = [np.array(x, np.int64) for x in examples["terms"].to_pylist()]
    kept = np.append(np.arange(len(alone)), telling_in_pairs(found, labels, len(alone), len(buckets)))
    row = np.full(len(buckets), -1)
    row[kept] = np.arange(len(kept))
    return fit(buckets[kept], [row[x][row[x] >= 0] for x in found], labels)


def score_toxicity(documents: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """Documents with a probability of being toxic, as the struct ``name`` with the field ``score``.

    Only ``text`` is looked at, all of it. Null and empty texts, and texts
    without any weighted term, get the score of a text about which nothing is known.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> list[pa.Array]:
        found = [np.empty(0)]
        for _, block in text_blocks(texts):
            found.append(shared.value.score(*hashed_terms(block), len(block)))
        return [pa.array(np.concatenate(found))]

    return annotate(documents, scores, T.StructType([T.StructField("score", T.DoubleType())]), name)


def without_toxic(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns.

    Null and empty texts score alike, as ``score_toxicity`` tells, and stay unless toxic texts
    prevail among the labelled ones. Repeated rows stay or go together.
    """
    name = free_name(documents, "toxicity")
    return score_toxicity(documents, model, name).where(F.col(name)["score"] < threshold).select(documents.columns)
