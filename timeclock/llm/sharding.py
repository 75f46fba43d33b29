"""Deal documents out to shards of limited size by extendible hashing.

The first bits of a document's hash name its shard. All shards start with the
same number of bits; only those above the byte limit are split on one more bit,
until every shard fits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.llm.annotate import free_name
from timeclock.llm.store import stored

HASH_BITS = 63
#: The last bits tell rows of one doc_id apart; all others come from the doc_id.
ROW_BITS = 23


def _key() -> Column:
    own = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS + ROW_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    return F.shiftleft(own, ROW_BITS) + row


def _bits(key: str, depth: int) -> Column:
    return F.shiftright(key, HASH_BITS - depth)


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Shards of ``sizes`` (``key``, ``n_bytes``): the keys ``low`` to ``high`` that each holds.

    ``start`` has the bits that all shards begin with, ``shard`` all bits of its
    own, as text; ``shard_bytes`` and ``shard_rows`` count what is in it.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    first = depth = max(0, math.floor(math.log2(max(1, total / max_bytes))))
    done = []
    while True:
        shards = sizes.groupBy(_bits("key", depth).alias("bits")).agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
        shards = stored(shards, "shards")
        large = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1) & F.lit(depth < HASH_BITS)
        low = F.shiftleft("bits", HASH_BITS - depth)
        name = F.lpad(F.bin("bits"), depth, "0") if depth else F.lit("")
        done.append(
            shards.where(~large).select(
                F.shiftright("bits", depth - first).alias("start"),
                low.alias("low"),
                (low + F.lit((1 << (HASH_BITS - depth)) - 1)).alias("high"),
                name.alias("shard"),
                "shard_bytes",
                "shard_rows",
            )
        )
        large = shards.where(large).select("bits")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done).withColumn("first_bits", F.lit(first))
        sizes = stored(sizes.join(large, _bits("key", depth) == F.col("bits"), "left_semi"), "sizes")
        depth += 1


def assign_shards(documents: DataFrame, max_bytes: int, name: str = "shard") -> DataFrame:
    """Documents with the shard that each belongs to; no shard's texts exceed ``max_bytes`` in UTF-8.

    ``documents`` needs ``doc_id`` and ``text``; a null text has no bytes. A
    single text above the limit gets a shard of its own. Documents keep their
    shard however they are ordered; only rows that repeat a doc_id (or have
    none) may be dealt out by their place, when they alone fill a shard. Keys are
    stored with the documents, so shards are filled as they were measured, also
    when the input comes in another order each time it is read.

    Adds the struct ``name``: ``shard`` (its hash bits as text, '' if one shard
    holds all), ``n_bytes``, ``shard_bytes`` and ``shard_rows``. Other columns
    stay as they are.
    """
    key, start, name = (free_name(documents, x) for x in ("key", "start", name))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    keyed = stored(documents.withColumn(key, _key()), "keyed")
    sizes = stored(keyed.select(F.col(key).alias("key"), size.alias("n_bytes")), "sizes")
    shards = stored(shard_directory(sizes, max_bytes), "directory")
    first = (shards.select("first_bits").first() or [0])[0]
    shards = shards.select(F.col("start").alias(start), F.struct("low", "high", "shard", "shard_bytes", "shard_rows").alias(name))
    found = keyed.withColumn(start, _bits(key, first)).join(shards, start).where(F.col(key).between(F.col(name)["low"], F.col(name)["high"]))
    fields = [F.col(name)["shard"].alias("shard"), size.alias("n_bytes"), F.col(name)["shard_bytes"].alias("shard_bytes")]
    return found.select(*documents.columns, F.struct(*fields, F.col(name)["shard_rows"].alias("shard_rows")).alias(name))


def write_shards(documents: DataFrame, path: str, max_bytes: int) -> None:
    """Write the documents below ``path``, each shard as one file in a folder ``shard=b<bits>``."""
    column = free_name(documents, "shard")
    found = assign_shards(documents, max_bytes, column)
    named = found.withColumn(column, F.concat(F.lit("b"), F.col(column)["shard"]))
    named.repartition(column).write.partitionBy(column).parquet(path)
