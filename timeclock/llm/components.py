"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.store import stored

#: Tasks that the rows of one key are dealt out over, at most.
SHARES = 1024


def with_smallest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``key`` as the column ``name``, null if it has none.

    Rows are dealt out by key and a hash of the row, so any key may hold most of
    them. Rows without a key are dropped.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int"))
    shares = dealt.groupBy(key, "share").agg(F.min(value).alias(name))
    found = shares.groupBy(key).agg(F.min(name).alias(name), F.collect_list("share").alias("shares"))
    return dealt.join(found.select(key, name, F.explode("shares").alias("share")), [key, "share"]).drop("share")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``, both bigint).

    Returns ``node`` and ``root``, one row for each node that has a link to
    another one, roots included. Null ends and links of a node to itself are ignored.

    Each round ties every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of these, until all
    components are stars. The links of a node are dealt out over tasks, so it may
    have any number of them; rounds grow with the logarithm of the path length.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_smallest(both, "a", "b", "least").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smaller = with_smallest(larger.distinct(), "a", "b", "least").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(smaller.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and a sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
