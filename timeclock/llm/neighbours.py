"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is linked to its nearest neighbours, and this graph is
cut into parts of equal size that keep neighbours together. A small classifier
learns from it which part a vector belongs to. It deals out all vectors, and it
sends each query to its most probable parts, where distances are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclock.llm.store import stored

#: Vectors that the partition is learned from at most, chosen by a hash of their id.
SAMPLE_ROWS = 10_000
#: Vectors in a part, while there are no more parts than the sample can tell apart. More parts are
#: searched more sparingly.
PART_ROWS = 1000
PARTS = (16, 256)
#: Queries go to as many parts as hold this share of the neighbours in the sample.
REACHED = 0.95
#: Vectors, and queries, compared in one task; larger parts are dealt out over several.
GROUP_ROWS = 2000
_LINKS = 10


@dataclass
class Router:
    """A linear classifier of parts."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    probes: int  # parts that each query is sent to

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.c_[(vectors - self.centre) / self.scale, np.ones(len(vectors))] @ self.weights


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Indexes of the nearest other vectors of each."""
    squares, found = (vectors**2).sum(1), []
    for start in range(0, len(vectors), 200):
        block = vectors[start : start + 200]
        far = squares - 2 * block @ vectors.T
        far[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        found.append(np.argpartition(far, min(links, len(vectors) - 1) - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """A part for each vector, of nearly equal sizes, with most links inside parts.

    Vectors are first halved along their widest direction. Then each moves to
    the part of most of its neighbours, the most eager first, while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    while part.max() + 1 < parts:
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")]] = 2 * p + (np.arange(len(own)) >= len(own) / 2) + parts * 2
        part -= parts * 2
    room = math.ceil(1.1 * len(vectors) / parts)
    for _ in range(rounds):
        near = np.stack([(part[graph] == p).sum(1) for p in range(parts)], 1)
        gain = near.max(1) - near[np.arange(len(part)), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            to = near[i].argmax()
            if sizes[to] < room:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
    return part


def parts_for(rows: int) -> int:
    """The number of parts, a power of two, for so many vectors."""
    return min(PARTS[1], max(PARTS[0], 1 << max(0, math.ceil(math.log2(max(1, rows) / PART_ROWS)))))


def probes_needed(scores: np.ndarray, graph: np.ndarray) -> int:
    """The number of most probable parts in which vectors find ``REACHED`` of their neighbours."""
    order = np.argsort(-scores, axis=1, kind="stable")
    place = np.argsort(order, axis=1, kind="stable")
    found = np.take_along_axis(place, order[:, 0][graph], axis=1)
    return int(np.quantile(found, REACHED, method="inverted_cdf")) + 1


def train_router(vectors: np.ndarray, parts: int, steps: int = 300) -> Router:
    """Cut the sample's neighbour graph into ``parts`` (a power of two) and learn to tell them."""
    vectors = vectors.astype(np.float64)
    if len(vectors) < 20 * parts:
        return Router(np.zeros(vectors.shape[1]), 1.0, np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, _LINKS)
    part = balanced_parts(vectors, graph, parts)
    router = Router(vectors.mean(0), float(vectors.std()) or 1.0, np.zeros((vectors.shape[1] + 1, parts)), parts)
    inputs, wanted = np.c_[(vectors - router.centre) / router.scale, np.ones(len(vectors))], np.eye(parts)[part]
    speed = np.zeros_like(router.weights)
    for _ in range(steps):
        guess = np.exp(inputs @ router.weights - (inputs @ router.weights).max(1, keepdims=True))
        guess /= guess.sum(1, keepdims=True)
        speed = 0.9 * speed - 0.5 * (inputs.T @ (guess - wanted) / len(inputs) + 1e-5 * router.weights)
        router.weights += speed
    router.probes = probes_needed(router.scores(vectors), graph)
    return router


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _router(rows: DataFrame) -> Router | None:
    """A router learned in one task from ``SAMPLE_ROWS`` rows at most, those with the smallest hashes; None without rows."""
    order, n_rows = F.xxhash64("vec_id", "row"), rows.count()
    share = min(1.0, 2 * SAMPLE_ROWS / max(1, n_rows))
    likely = rows.where(order <= F.lit(int((share - 0.5) * 2**64) if share < 1 else 2**63 - 1))
    sample = likely.orderBy(order, "row").limit(SAMPLE_ROWS).select("vector")

    def train(batches):
        """One row with the router learned from all vectors of the only partition."""
        batches = [_matrix(batch.column(0)) for batch in batches if batch.num_rows]
        if batches:
            router = train_router(np.concatenate(batches), parts_for(n_rows))
            values = {"centre": router.centre.tolist(), "scale": router.scale, "weights": router.weights.tolist(), "probes": router.probes}
            yield pa.RecordBatch.from_pylist([values])

    found = sample.mapInArrow(train, "centre array<double>, scale double, weights array<array<double>>, probes long").first()
    return found and Router(np.array(found.centre), found.scale, np.array(found.weights), found.probes)


def _nearest(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The ``k`` vectors of a group nearest to each of its queries."""
        rows: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            ids, known = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
            for query, row, vector in zip(queries["query_id"].to_pylist(), queries["query_row"].to_pylist(), _matrix(queries["query_vector"]), strict=True):
                far = np.sqrt(((known - vector) ** 2).sum(1))
                others = np.flatnonzero(vectors["row"].to_numpy() != row)
                best = others[np.lexsort((ids[others], far[others]))[:k]]
                rows += [(query, row, int(ids[i]), float(far[i])) for i in best]
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds = {"query_id": pa.int64(), "query_row": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns, strict=True)})

    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (an array of numbers);
    ``is_query`` is a condition on them. ``score`` is the
    Euclidean distance in double precision, ties go to the smaller vec_id. A row
    is no neighbour of its own, but other rows of its vec_id are. Rows without
    id, and vectors that are null, zero, empty, hold nulls, NaN or infinities, or are
    not as long as most others, take no part. All others are indexed. With fewer than 320 vectors in the
    sample there is one part, and results are exact.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable)
    rows = stored(rows.select("vec_id", vector.alias("vector"), is_query.alias("asks"), F.monotonically_increasing_id().alias("row")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (lengths.length if lengths else 0))
    router = _router(rows)
    if router is None:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "double(0) as score")
    router = vectors.sparkSession.sparkContext.broadcast(router)

    def route(batches):
        for batch in batches:
            scores = router.value.scores(_matrix(batch.column(1))) if batch.num_rows else np.empty((0, 1))
            best = np.argsort(-scores, axis=1, kind="stable")[:, : router.value.probes]
            parts = [row if asks else row[:1] for row, asks in zip(best.tolist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int32()))], [*batch.schema.names, "parts"])

    shape = "vec_id long, vector array<double>, asks boolean, row long, parts array<int>"
    routed = stored(rows.mapInArrow(route, shape), "routed")
    # Vectors and queries of a part are both cut into groups, and each two of these meet in a task.
    sent = routed.select(F.posexplode("parts").alias("place", "part"), "asks").groupBy("part")
    sizes = [F.greatest(F.lit(1), F.ceil(F.count_if(c) / group_rows)).cast("int") for c in (F.col("place") == 0, F.col("asks"))]
    groups = stored(sent.agg(sizes[0].alias("groups"), sizes[1].alias("blocks")), "parts")
    group, block = (F.pmod(F.xxhash64("row"), n).cast("int") for n in ("groups", "blocks"))
    indexed = routed.withColumn("part", F.col("parts")[0]).join(F.broadcast(groups), "part")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    indexed = indexed.select("part", group.alias("group"), every_block, "vec_id", "vector", "row")
    asked = routed.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("row").alias("query_row"), F.col("vector").alias("query_vector"), F.explode("parts").alias("part"), "row"
    )
    asked = asked.join(F.broadcast(groups), "part").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    asked = asked.withColumn("block", block).drop("groups", "blocks", "row")
    pairs = asked.groupBy("part", "group", "block").cogroup(indexed.groupBy("part", "group", "block"))
    found = pairs.applyInArrow(_nearest(k), "query_id long, query_row long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
