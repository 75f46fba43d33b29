"""Group near-duplicate documents by min-max hashing.

A document's set is its distinct shingles of five words. Under each of 64
random orders of all shingles both the smallest and the largest one of the set
are kept: 128 values for 64 hash evaluations, each equal in two sets with the
probability of their similarity. Bands of four values put alike sets into
common buckets, where whole sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.llm.annotate import annotate, free_name
from timeclock.llm.components import connected_components, with_smallest
from timeclock.llm.store import stored
from timeclock.llm.words import SPACED, distinct_per_text, find_words, gram_hashes, mix, text_blocks

SHINGLE = 5
ORDERS = 64
#: Bands of two smallest and two largest shingles, all from different orders. Sets of
#: similarity 0.75 share no bucket with a probability of (1 - 0.75 ** 4) ** 32 = 0.000005.
BANDS = 32
#: Least similarity of linked sets, in hundredths.
SIMILARITY = 75
#: Sets compared in one task; larger buckets are dealt out over several.
GROUP_ROWS = 128

_FACTORS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(ORDERS + 1, 2 * ORDERS + 1, dtype=np.uint64))

SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
SHINGLES = T.StructType([T.StructField("shingles", T.BinaryType())])


def shingle_sets(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and the text of each; a text of fewer words is one shingle."""
    words = find_words(block, SPACED, lower=True)
    grams, whole = words.grams(SHINGLE)
    hashes, texts = [grams[whole]], [words.text[: len(grams)][whole]]
    lengths = np.diff(words.firsts)
    for text in np.flatnonzero((lengths > 0) & (lengths < SHINGLE)):
        first = words.firsts[text]
        hashes.append(gram_hashes(words.hashes[first : first + lengths[text]], int(lengths[text])))
        texts.append(np.array([text]))
    return distinct_per_text(np.concatenate(hashes), np.concatenate(texts))


def signatures(texts: pa.Array) -> list[pa.Array]:
    """Number of shingles and bucket keys of each text; a text without words has no keys."""
    sizes, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for _, block in text_blocks(texts):
        hashes, text = shingle_sets(block)
        size = np.bincount(text, minlength=len(block))
        sizes.append(size)
        if len(hashes):
            starts = (np.cumsum(size) - size)[size > 0]
            least, most = np.empty((2, ORDERS, len(starts)), np.uint64)
            for i in range(ORDERS):
                ordered = hashes * _FACTORS[i] + _SHIFTS[i]
                least[i], most[i] = np.minimum.reduceat(ordered, starts), np.maximum.reduceat(ordered, starts)
            most = np.roll(most, 2, axis=0)
            band = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(starts), axis=1)
            for value in (least[::2], least[1::2], most[::2], most[1::2]):
                band = mix(band ^ value)
            keys.append(band.T.ravel())
    n_shingles = np.concatenate(sizes)
    ends = np.concatenate([[0], np.cumsum(np.where(n_shingles > 0, BANDS, 0))])
    bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))
    return [pa.array(n_shingles, pa.int64()), bands]


def packed_shingles(texts: pa.Array) -> list[pa.Array]:
    """The distinct shingles of each text as bytes."""
    packed = []
    for _, block in text_blocks(texts):
        hashes, text = shingle_sets(block)
        ends = np.searchsorted(text, np.arange(len(block) + 1))
        packed += [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return [pa.array(packed, pa.binary())]


class Sets:
    """Sets of shingles that are compared with each other."""

    def __init__(self, packed: list[bytes]):
        parts = [np.frombuffer(x, np.uint64) for x in packed]
        self.sizes = np.array([len(x) for x in parts])
        self.ends = np.cumsum(self.sizes)
        values, self.members = np.unique(np.concatenate(parts), return_inverse=True)
        self.marked = np.zeros(len(values), bool)

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that are linked with set ``one``."""
        own = self.members[self.ends[one] - self.sizes[one] : self.ends[one]]
        self.marked[own] = True
        shared = np.concatenate([[0], np.cumsum(self.marked[self.members])])
        self.marked[own] = False
        common = shared[self.ends[others]] - shared[self.ends[others] - self.sizes[others]]
        return others[100 * common >= SIMILARITY * (self.sizes[one] + self.sizes[others] - common)]


def links_within(group: pa.Table) -> pa.Table:
    """Link the sets of a group to the first one that they are connected with.

    A set that is already connected is not compared with others of its kind
    again, so large groups of near copies take about one comparison a set.
    """
    keys, sets = group["set"].to_numpy(), Sets(group["shingles"].to_pylist())
    left, found = np.arange(len(keys)), []
    while len(left):
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            linked = sets.alike(waiting.pop(), left)
            left = np.setdiff1d(left, linked, assume_unique=True)
            waiting += linked.tolist()
            found += [(keys[root], keys[x]) for x in linked]
    return _links(found)


def links_across(group: pa.Table) -> pa.Table:
    """Link sets that stand apart with those of other components, one link to each."""
    keys, roots, apart = (group[c].to_numpy(zero_copy_only=False) for c in ("set", "root", "apart"))
    sets, found = Sets(group["shingles"].to_pylist()), []
    for one in np.flatnonzero(apart):
        linked = sets.alike(one, np.flatnonzero(roots != roots[one]))
        found += [(keys[one], keys[linked[i]]) for i in np.unique(roots[linked], return_index=True)[1]]
    return _links(found)


def _links(found: list[tuple]) -> pa.Table:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(documents: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Groups of documents that are linked by a shingle similarity of at least 0.75.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns a row for each row: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable over links.

    A-Z count as a-z, words are parted by white space, and a text of fewer than
    five words is one shingle. Null texts and texts without words are linked
    with nothing, not even each other. Rows without a doc_id join groups, but
    never name them. Rows that repeat a doc_id are documents of their own.

    Copies are compared once. Buckets of more than ``group_rows`` sets are
    dealt out over tasks; what is then not connected with most of its bucket is
    compared with all of it, so that no link is lost in large groups.
    """
    found = _grouped(documents.select("doc_id", "text"), group_rows)
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "text_key", "n_shingles", own.alias("component_id"))


def _grouped(documents: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The columns of ``documents`` but ``text``, with ``component_id`` and ``root``, which also tells groups without a doc_id apart."""
    others = [c for c in documents.columns if c != "text"]
    documents = documents.withColumn("text_key", F.xxhash64("text"))
    signed = stored(annotate(documents, signatures, SIGNATURE, "signature").select(*others, "text_key", "signature.*"), "signatures")
    texts = signed.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    texts = stored(texts, "texts")
    members = _bucket_members(texts, group_rows)
    linked = connected_components(_confirmed_links(documents, texts, members))
    linked = linked.join(texts, F.col("node") == F.col("text_key")).select("text_key", "root", "first_id")
    alone = texts.join(linked, "text_key", "left_anti").select("text_key", F.col("first_id").alias("component_id"), F.col("text_key").alias("root"))
    ids = with_smallest(linked, "root", "first_id", "component_id").select("text_key", "component_id", "root").unionByName(alone)
    ids = stored(ids, "components")
    return signed.select(*others, "text_key", "n_shingles").join(ids, "text_key", "left")


def _bucket_members(texts: DataFrame, group_rows: int) -> DataFrame:
    """The sets of each bucket with several, where buckets of the same sets count once."""
    entries = texts.select(F.explode("bands").alias("bucket"), F.col("text_key").alias("set"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("set")).alias("sets")).where("rows > 1")
    buckets = buckets.groupBy("rows", "sets").agg(F.min("bucket").alias("bucket")).select("bucket", "rows")
    parts = F.ceil(F.col("rows") / group_rows)
    part = F.pmod(F.xxhash64("set", "bucket"), parts).cast("int")
    return stored(entries.join(buckets, "bucket").select("bucket", "set", parts.cast("int").alias("parts"), part.alias("part")), "buckets")


def _confirmed_links(documents: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links between whole sets that share a bucket, enough to connect all that are connected."""
    wanted = members.select(F.col("set").alias("text_key")).distinct().join(texts.select("text_key", "first_id"), "text_key")
    same = documents["doc_id"].eqNullSafe(wanted["first_id"]) & (documents["text_key"] == wanted["text_key"])
    chosen = documents.join(wanted, same, "left_semi")
    sets = annotate(chosen, packed_shingles, SHINGLES, "packed").select(F.col("text_key").alias("set"), "packed.shingles")
    sets = stored(sets, "shingles").dropDuplicates(["set"])
    shape = "a long, b long"
    links = members.join(sets, "set").select("bucket", "part", "set", "shingles").groupBy("bucket", "part").applyInArrow(links_within, shape)
    links = stored(links, "links")
    split = members.where("parts > 1")
    if split.isEmpty():
        return links
    roots = connected_components(links)
    rooted = split.join(roots, F.col("set") == F.col("node"), "left").select("bucket", "set", "parts", "part", F.coalesce("root", "set").alias("root"))
    rooted = stored(rooted, "rooted")
    most = rooted.groupBy("bucket", "root").count().groupBy("bucket").agg(F.max_by("root", "count").alias("most"), F.sum("count").alias("rows"), F.max("count").alias("in_most"))
    most = most.where("rows > in_most").withColumn("blocks", F.ceil((F.col("rows") - F.col("in_most")) / GROUP_ROWS).cast("int"))
    rooted = rooted.join(most.select("bucket", "most", "blocks"), "bucket")
    every = rooted.select("bucket", "set", "root", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(False).alias("apart"))
    apart = rooted.where("root <> most").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    apart = apart.select("bucket", "set", "root", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block", F.lit(True).alias("apart"))
    pairs = every.unionByName(apart).join(sets, "set").groupBy("bucket", "part", "block")
    return links.unionByName(stored(pairs.applyInArrow(links_across, shape), "links"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id, with its own columns.

    Among rows that repeat this doc_id, and in a group without any, the first
    row stays. Rows linked with no other one stay, as do all without words.
    Rows are numbered once and stored with their number, which tells them apart.
    """
    row = free_name(documents, "row")
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = _grouped(numbered.select("doc_id", "text", F.col(row).alias("row")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = found.where("n_shingles > 0").groupBy("root").agg(first.alias(row)).select(row)
    kept = kept.unionByName(found.where("n_shingles = 0").select(F.col("row").alias(row)))
    return numbered.join(kept, row, "left_semi").select(documents.columns)
