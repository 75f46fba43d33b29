"""Mix the branches of a corpus to target weights.

A tree such as form, language, source holds the corpus in its leaves. The
budget of tokens goes down the tree by weight. A branch gets at most what its
leaves can give in the allowed number of epochs; what it can't use goes to its
siblings by their weights, and only what all of them can't use stays unspent
for the branches above. Each leaf gives its documents in a seeded order, whole
epochs first and then the beginning of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.llm.annotate import free_name
from timeclock.llm.store import stored

#: Documents in which the end of a leaf's share is looked up one by one.
EDGE_ROWS = 256
_BITS = 8


def count_words(text: Column) -> Column:
    """Words parted by white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def spread_budget(leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float], budget: float) -> DataFrame:
    """``leaves`` (``path``, ``capacity``) with the ``budget`` of each; branches without a weight count 1.

    Leaves below a branch of weight 0 are left out first, as they can't use what their branch gets.

    At each level all siblings get the same tokens per weight, except those that
    give all they have. Siblings sorted by capacity per weight run full in that
    order, so two running sums find the level.
    """
    key = lambda path: "\x1f".join(path)
    stated = {key(path): float(weight) for path, weight in weights.items()}
    weight_of = F.create_map(*[F.lit(x) for pair in stated.items() for x in pair]) if stated else None
    closed = [path for path, weight in stated.items() if weight <= 0]
    for level in range(1, depth + 1) if closed else ():
        leaves = leaves.where(~F.array_join(F.slice("path", 1, level), "\x1f").isin(closed))
    shares = leaves.select(F.slice("path", 1, 0).alias("parent")).distinct().withColumn("given", F.lit(float(budget)))
    for level in range(1, depth + 1):
        node = F.slice("path", 1, level)
        nodes = leaves.groupBy(node.alias("node")).agg(F.sum("capacity").cast("double").alias("capacity"))
        weight = F.lit(1.0) if weight_of is None else F.coalesce(F.try_element_at(weight_of, F.array_join("node", "\x1f")), F.lit(1.0))
        nodes = nodes.withColumn("weight", weight).withColumn("parent", F.slice("node", 1, level - 1))
        siblings = Window.partitionBy("parent")
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
        before = F.sum("capacity").over(order) - F.col("capacity")
        lighter = F.sum("weight").over(order) - F.col("weight")
        nodes = nodes.join(shares, "parent").select(
            "*", before.alias("before"), (F.sum("weight").over(siblings) - lighter).alias("rest")
        )
        full = F.col("capacity") / F.col("weight") * F.col("rest") + F.col("before") <= F.col("given")
        nodes = nodes.withColumn("full", full)
        used = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        given = F.when(F.col("full"), F.col("capacity")).otherwise((F.col("given") - used) / open_weight * F.col("weight"))
        shares = nodes.select(F.col("node").alias("parent"), given.alias("given"))
    return leaves.join(shares.withColumnRenamed("parent", "path"), "path").withColumnRenamed("given", "budget")


def mix(
    documents: DataFrame,
    levels: list[Column],
    weights: dict[tuple[str, ...], float],
    share: float,
    max_epochs: int = 1,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Documents of each leaf up to its budget, once for each epoch that takes them.

    ``documents`` needs ``doc_id`` and ``text``. ``levels`` are the tree's levels
    from the top; a null value is the branch ''. ``weights`` gives weights by
    path, ``share`` the budget as a part of all tokens (words). The last document
    that a leaf gives may go beyond its budget. Rows of one doc_id in one leaf
    are taken together. Leaves without tokens and branches of weight 0 give nothing.

    Adds the struct ``name``: ``path``, ``n_tokens``, ``epoch`` (from 1) and the
    leaf's ``budget`` in tokens. Other columns stay as they are.
    """
    path = F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels])
    rows = documents.select(path.alias("path"), "doc_id", count_words(F.col("text")).alias("tokens"))
    rows = stored(rows.groupBy("path", "doc_id").agg(F.sum("tokens").alias("tokens")), "tokens")
    leaves = rows.groupBy("path").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    leaves = stored(leaves.withColumn("capacity", F.col("tokens") * max_epochs), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = spread_budget(leaves, len(levels), weights, total * share)
    epochs = F.floor(F.col("budget") / F.col("tokens"))
    leaves = leaves.select("path", "budget", epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest"))
    leaves = stored(leaves, "budgets")
    leaves = stored(leaves.join(_edges(rows, leaves, seed), "path", "left"), "shares")

    leaf, share, name = (free_name(documents, x) for x in ("leaf", "share", name))
    shares = leaves.select(F.col("path").alias(leaf), F.struct("budget", "epochs", "edge").alias(share))
    given = documents.withColumn(leaf, path).join(shares, leaf)
    started = _order(F.col(share)["epochs"], seed) <= F.col(share)["edge"]
    epochs = F.col(share)["epochs"] + F.when(started, 1).otherwise(0)
    given = given.where(epochs > 0).withColumn(share, F.struct(F.col(share)["budget"].alias("budget"), epochs.alias("epochs")))
    found = F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.col(share)["epochs"]),
        lambda epoch: F.struct(
            F.col(leaf).alias("path"),
            count_words(F.col("text")).alias("n_tokens"),
            epoch.alias("epoch"),
            F.col(share)["budget"].alias("budget"),
        ),
    )
    return given.select(*documents.columns, F.explode(found).alias(name))


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch, as a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", epoch.cast("bigint"), F.lit(seed)), 1)


def _edges(rows: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """The last place that each leaf's started epoch takes, as ``path`` and ``edge``.

    Places are counted by their first bits, then only the part that holds the
    edge by the next bits, until few documents are left in it. So no task sorts
    a whole leaf.
    """
    near = rows.join(leaves.where("rest > 0"), "path").select("path", "rest", "tokens", _order(F.col("epochs"), seed).alias("place"))
    for bits in range(_BITS, 63, _BITS):
        part = F.shiftright("place", 63 - bits)
        parts = near.groupBy("path", "rest", part.alias("part")).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
        before = F.sum("tokens").over(Window.partitionBy("path").orderBy("part")) - F.col("tokens")
        parts = parts.withColumn("before", before).where("before < rest and rest <= before + tokens")
        parts = stored(parts.select("path", "part", (F.col("rest") - F.col("before")).alias("left"), "rows"), "parts")
        near = near.join(parts, "path").where(part == F.col("part")).select("path", F.col("left").alias("rest"), "tokens", "place")
        if (parts.agg(F.max("rows")).first()[0] or 0) <= EDGE_ROWS:
            break
        near = stored(near, "edges")
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy("place")) - F.col("tokens")
    return near.withColumn("before", before).where("before < rest").groupBy("path").agg(F.max("place").alias("edge"))
