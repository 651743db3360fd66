"""Corpus-wide tree edits: node table in, node table out.

A condition is a ``Column`` predicate over node rows. Renames and attribute
edits are projections; removals and insertions use one running window per
document over ``open_seq`` instead of interval self-joins, so their cost is
linear in the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import xmldoc
from .nodes import ATTR_TYPE, DOC_KEYS, NODE_NAMES


def _cond(where: Column) -> Column:
    return F.coalesce(where, F.lit(False))


def update_nodes(nodes: DataFrame, where: Column, name=None, value=None, kind=None) -> DataFrame:
    """Rename, revalue or retype every node matching ``where``."""
    hit = _cond(where)
    out = nodes
    for col, new in (("name", name), ("value", value), ("kind", kind)):
        if new is not None:
            new_col = new if isinstance(new, Column) else F.lit(new)
            out = out.withColumn(col, F.when(hit, new_col).otherwise(F.col(col)))
    return out


def update_attributes(
    nodes: DataFrame, where: Column, attribute: str, new_name: str | None = None, value=None
) -> DataFrame:
    """Rename and/or revalue every attribute named exactly ``attribute`` on
    matching nodes; ``value`` is a function of the old value Column."""
    def edit(a):
        nm = F.lit(new_name) if new_name is not None else a["name"]
        val = value(a["value"]) if value is not None else a["value"]
        return F.when(a["name"] == F.lit(attribute), F.struct(nm.alias("name"), val.alias("value"))).otherwise(a)

    return nodes.withColumn(
        "attrs", F.when(_cond(where), F.transform("attrs", edit)).otherwise(F.col("attrs"))
    )


def insert_attributes(
    nodes: DataFrame, where: Column, name: str, value: Column, position: str = "last", before: str | None = None
) -> DataFrame:
    """Add attribute ``name=value`` first, last, or before the first
    attribute named ``before`` (last when there is none)."""
    new = F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
    attrs = F.col("attrs")
    if position == "first":
        edited = F.array_prepend(attrs, new)
    elif position == "before":
        idx = F.array_position(F.transform(attrs, lambda a: a["name"]), F.lit(before))
        edited = F.when(idx > 0, F.array_insert(attrs, idx.cast("int"), new)).otherwise(F.array_append(attrs, new))
    else:
        edited = F.array_append(attrs, new)
    return nodes.withColumn("attrs", F.when(_cond(where), edited).otherwise(attrs))


def remove_attributes(nodes: DataFrame, where: Column, name: str | None = None, scope: str = "named") -> DataFrame:
    """Drop attributes of matching nodes: every one ``named`` ``name``, the
    ``first``, the ``last`` or ``all``; order of the rest is kept."""
    attrs = F.col("attrs")
    if scope == "named":
        edited = F.filter(attrs, lambda a: a["name"] != F.lit(name))
    elif scope == "first":
        edited = F.slice(attrs, 2, F.greatest(F.size(attrs) - 1, F.lit(0)))
    elif scope == "last":
        edited = F.slice(attrs, 1, F.greatest(F.size(attrs) - 1, F.lit(0)))
    elif scope == "all":
        edited = F.array().cast(ATTR_TYPE)
    else:
        raise ValueError(f"unknown scope {scope!r}")
    return nodes.withColumn("attrs", F.when(_cond(where), edited).otherwise(attrs))


def remove_nodes(nodes: DataFrame, where: Column, scope: str = "node", keys=DOC_KEYS) -> DataFrame:
    """Remove matching nodes (``node``), or their ``children``,
    ``first_child`` or ``last_child``, together with all descendants.

    A node goes when some removed node opened before it closes after it
    opens: one running ``max(close_seq)`` of the removed nodes per document.
    For ``children`` the maximum is over the matches that opened earlier, so
    what lies inside a match goes and the match stays.
    Remaining rows keep every column (numbering gaps are allowed).
    """
    keys = list(keys)
    marked = nodes.withColumn("_hit", _cond(where))
    in_order = Window.partitionBy(*keys).orderBy("open_seq")
    w = in_order.rowsBetween(Window.unboundedPreceding, 0)
    if scope == "node":
        target = marked.withColumn("_target", F.col("_hit"))
    elif scope == "children":
        target = marked.withColumn("_target", F.col("_hit"))
        w = in_order.rangeBetween(Window.unboundedPreceding, -1)
    elif scope in ("first_child", "last_child"):
        # Each node meets its parent in a window over (document, parent id):
        # the parent, keyed by its own id, passes on whether it matched.
        as_parent = marked.select(*keys, F.col("node_id").alias("_id"), F.col("_hit").alias("_ph"), F.lit(True).alias("_p"))
        as_child = marked.select("*", F.col("parent_id").alias("_id"), F.lit(None).cast("boolean").alias("_ph"),
                                 F.lit(False).alias("_p"))
        t = (
            as_child.unionByName(as_parent, allowMissingColumns=True)
            .withColumn("_phit", F.coalesce(F.max("_ph").over(Window.partitionBy(*keys, "_id")), F.lit(False)))
            .filter(~F.col("_p"))
            .drop("_id", "_ph", "_p")
        )
        order = F.col("open_seq") if scope == "first_child" else F.desc("open_seq")
        rn = F.row_number().over(Window.partitionBy(*keys, "parent_id").orderBy(order))
        target = t.withColumn("_target", F.col("_phit") & (rn == 1))
    else:
        raise ValueError(f"unknown scope {scope!r}")
    reach = F.max(F.when(F.col("_target"), F.col("close_seq"))).over(w)
    kept = target.withColumn("_reach", reach).filter(F.col("_reach").isNull() | (F.col("_reach") < F.col("open_seq")))
    return kept.drop("_hit", "_phit", "_target", "_reach")


def fragment_nodes(fragment_xml: str) -> list[tuple]:
    """Nodes of a small XML fragment relative to its root (document node
    dropped): ``(rel_id, rel_parent, rel_open, rel_close, rel_depth, kind,
    name, value, attrs)``."""
    out = []
    for node_id, parent_id, o, c, depth, kind, name, value, attrs in xmldoc.shred(fragment_xml):
        if node_id == 0:
            continue
        out.append((node_id - 1, parent_id - 1 if parent_id else None, o - 1, c - 1, depth - 1, kind, name, value, attrs))
    return out


def insert_nodes(
    nodes: DataFrame, where: Column, fragment_xml: str, position: str = "before", keys=DOC_KEYS
) -> DataFrame:
    """Insert a copy of ``fragment_xml`` at every matching node and
    renumber document order.

    ``position`` is ``before`` (preceding sibling), ``first`` or ``last``
    child. Existing node ids stay; new nodes take ids above the document's
    previous maximum in preorder (anchors in document order). ``open_seq``
    and ``close_seq`` are renumbered exactly as shredding the edited tree
    would number them: every event shifts by twice the fragment size for
    each insertion point at or before it, counted by one running sum over
    the document's events.
    """
    keys = list(keys)
    frag = fragment_nodes(fragment_xml)
    k = len(frag)
    point = {
        "before": F.col("open_seq"),
        "first": F.col("open_seq") + 1,
        "last": F.col("close_seq"),
    }[position]
    # Every node gives a start and an end event, and every match an insertion
    # point, all made from the node's one row, so that the table is shuffled
    # once. Only the start event keeps the node's content.
    event = F.col("_event")
    at_point = event == "point"
    events = (
        nodes.withColumn("_hit", _cond(where))
        .select("*", F.explode(F.array(F.lit("open"), F.lit("close"), F.lit("point"))).alias("_event"))
        .filter(~at_point | F.col("_hit"))
        .select(
            *keys, "_event", "node_id", "parent_id", "depth",
            F.when(at_point, point).when(event == "open", F.col("open_seq")).otherwise(F.col("close_seq")).alias("_s"),
            F.when(at_point, 0).otherwise(1).alias("_ord"),
            *[F.when(event == "open", F.col(c)).alias(c) for c in ("kind", "name", "value", "attrs")],
        )
    )
    run = Window.partitionBy(*keys).orderBy("_s", "_ord").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("_c", F.sum(F.when(at_point, 1).otherwise(0)).over(run))
    events = events.withColumn("_max", F.max("node_id").over(Window.partitionBy(*keys)))

    lit_frag = F.array(*[
        F.struct(
            F.lit(r[0]).cast("bigint").alias("rel_id"), F.lit(r[1]).cast("bigint").alias("rel_parent"),
            F.lit(r[2]).cast("bigint").alias("rel_open"), F.lit(r[3]).cast("bigint").alias("rel_close"),
            F.lit(r[4]).cast("int").alias("rel_depth"), F.lit(r[5]).alias("kind"), F.lit(r[6]).alias("name"),
            F.lit(r[7]).alias("value"),
            F.array(*[F.struct(F.lit(a).alias("name"), F.lit(v).alias("value")) for a, v in r[8]]).cast(ATTR_TYPE).alias("attrs"),
        )
        for r in frag
    ])
    j = F.col("_c") - 1
    base_id = F.col("_max") + 1 + j * k
    start = F.col("_s") + 2 * k * j
    moved = F.col("_s") + 2 * k * F.col("_c")
    as_child = position in ("first", "last")
    root_parent = F.col("node_id") if as_child else F.col("parent_id")
    root_depth = F.col("depth") + (1 if as_child else 0)
    new_parent = F.when(F.col("f.rel_parent").isNull(), root_parent).otherwise(base_id + F.col("f.rel_parent"))
    # An insertion point becomes the fragment's nodes; other events stay one row.
    rows = events.select("*", F.explode_outer(F.when(at_point, lit_frag)).alias("f")).select(
        *keys,
        F.when(at_point, base_id + F.col("f.rel_id")).otherwise(F.col("node_id")).alias("node_id"),
        F.when(at_point, new_parent).otherwise(F.col("parent_id")).alias("parent_id"),
        F.when(at_point, start + F.col("f.rel_open")).when(event == "open", moved).alias("open_seq"),
        F.when(at_point, start + F.col("f.rel_close")).when(event == "close", moved).alias("close_seq"),
        F.when(at_point, (root_depth + F.col("f.rel_depth")).cast("int")).otherwise(F.col("depth")).alias("depth"),
        *[F.when(at_point, F.col(f"f.{c}")).otherwise(F.col(c)).alias(c) for c in ("kind", "name", "value", "attrs")],
    )
    content = ("parent_id", "depth", "kind", "name", "value", "attrs")
    return rows.groupBy(*keys, "node_id").agg(
        F.max("open_seq").alias("open_seq"), F.max("close_seq").alias("close_seq"),
        *[F.first(c, ignorenulls=True).alias(c) for c in content],
    ).select(*keys, *NODE_NAMES)
