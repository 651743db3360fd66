"""Merkle manifest of a dataset: one digest that stands for every row.

Each row's digest is a leaf. The leaves of a group (a source, say) stand in the
order of their keys, and every 16 in a row are hashed into one node of the next
level until one is left, the group's subroot. The subroots are hashed the same
way into the root. A row is proved by the digests beside its path to the root:
hashed with them, a changed row gives another root.

On every level a node sees its neighbours through lag and lead columns of fixed
offsets, masked by its place in its run of 16 and by the length of that run.
The first node of a run hashes the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import if_small

#: Nodes that are hashed into one of the next level.
RUN = 16
#: Parent of a node that has none in its own tree.
NO_PARENT = -1


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the values of a row, in hex. Each is written with its length
    in bytes before it, so no two different rows give the same bytes; a NULL is
    a single dash."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def group_key(group: str) -> Column:
    """The group as text that is never NULL and sorts like it, NULL first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0 in the given
    order, and the ``size`` of the tree.

    Rows are sorted in ranges, and each range adds the number of rows in the
    ranges before it, so a tree of any size is numbered by many tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # the id counts the rows of a range, with the range's number above bit 33
    rows = materialize(ranges.withColumn("at", F.monotonically_increasing_id())).withColumn("range", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = rows.join(if_small(starts, F.octet_length("tree") + 40), ["tree", "range"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` of one level with their ``parent`` and the joined digests
    ``before`` and ``after`` them in their run."""
    nodes = nodes.withColumn("parent", F.when(F.col("size") > 1, F.floor(F.col("place") / RUN)).otherwise(NO_PARENT))
    slot = F.pmod("place", F.lit(RUN))
    length = F.least(F.lit(RUN), F.col("size") - F.col("place") + slot)
    run = Window.partitionBy("tree", "parent").orderBy("place")
    before = [F.when(slot >= k, F.lag("digest", k).over(run)).otherwise("") for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(run)).otherwise("") for k in range(1, RUN)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def next_level(nodes: DataFrame) -> DataFrame:
    """The parents of a level's nodes, for the trees that have several."""
    first = with_siblings(nodes.filter("size > 1")).filter(F.pmod("place", F.lit(RUN)) == 0)
    return first.select("tree", F.col("parent").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), F.sha2(F.concat("digest", "after"), 256).alias("digest"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels over ``leaves`` (``tree, place, size, digest``). A tree ends
    on the level where it has a single node."""
    found, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        found.append(materialize(next_level(found[-1])))
        size = -(-size // RUN)
    return found


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest``: the last node of each tree."""
    last = [level.filter("size = 1").select("tree", "digest") for level in levels]
    out = last[0]
    for part in last[1:]:
        out = out.unionByName(part)
    return out


def with_steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``steps``, the siblings on each level up to the root, and
    the other columns of ``above``, which has the ``steps`` that each tree's last
    node has above it.

    Steps are handed down from level to level. Only a sixteenth of the leaves
    have a node above them, so the long lists of digests are never shuffled with
    the leaves.
    """
    top = above.withColumn("parent", F.lit(NO_PARENT).cast("long"))
    known, own = top, F.array(F.struct("before", "after"))
    for i, level in reversed(list(enumerate(levels))):
        higher = known.withColumnRenamed("steps", "higher")
        nodes = with_siblings(level).join(higher, ["tree", "parent"])
        nodes = nodes.withColumn("steps", F.when(F.col("size") > 1, F.concat(own, F.col("higher"))).otherwise(F.col("higher")))
        if i:
            known = nodes.select("tree", F.col("place").alias("parent"), *(c for c in above.columns if c != "tree")).unionByName(top)
    return nodes.drop("parent", "before", "after", "higher")


def fold(digest: str | Column, steps: str | Column) -> Column:
    """The root that a leaf leads to with its proof."""
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


@dataclass
class Manifest:
    """``leaves`` has the key column, ``leaf``, ``received`` (the digest of the
    row as received), ``subroot`` and ``steps``; ``groups`` has the ``subroot``
    of each ``tree``, which is the group with ``=`` before it, or empty for NULL."""

    leaves: DataFrame
    groups: DataFrame
    root: str | None


def build(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source", received: dict[str, str] | None = None) -> Manifest:
    """The manifest over the given ``columns`` of ``docs``.

    Every row is a leaf, with NULLs or without. Rows of one group with the same
    key, or none, stand in the order of their digests, and NULL keys come first.
    An empty table has no root. ``received`` names, for columns whose values came
    back from elsewhere, the columns that hold those.

    Texts are read and hashed once and are not shuffled.
    """
    as_received = [(received or {}).get(c, c) for c in columns]
    rows = docs.select(F.col(f"`{key}`").alias("key"), group_key(group).alias("tree"), row_digest(columns).alias("digest"), row_digest(as_received).alias("received"))
    trees = levels(in_order(materialize(rows), ["key", "digest"]))
    subroots = materialize(tops(trees))
    joint = levels(in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"), ["member"]))
    root = tops(joint).first()
    start = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast("array<struct<before:string,after:string>>").alias("steps"))
    above = materialize(with_steps(joint, start).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "steps"))
    leaves = with_steps(trees, above).select(F.col("key").alias(key), F.col("digest").alias("leaf"), "received", "subroot", "steps")
    return Manifest(leaves, above.select("tree", "subroot"), root and root["digest"])


def audit(docs: DataFrame, columns: list[str], received: dict[str, str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """Whether each row still is what the manifest recorded: its ``leaf``, the
    ``subroot`` and ``root``, the digest of its proof, and the root that the row
    as received leads to with that proof. See ``build`` for the arguments and
    for odd rows."""
    made = build(docs, columns, key, group, received)
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    folded = made.leaves.withColumns({
        "root": F.lit(made.root), "proof_sha256": F.sha2(siblings, 256), "folded_root": fold("received", "steps"),
    })
    return folded.select(key, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
