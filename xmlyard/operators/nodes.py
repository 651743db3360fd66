"""The node table: XML of any shape as rows, and the operators over it.

Every document becomes one row per node (document, declaration, doctype,
pi, comment, element, data, cdata) keyed by the document key columns and
``node_id`` (preorder, 0 for the document). ``open_seq``/``close_seq``
number each node's start and end event from one counter per document, so
a descendant's interval lies inside its ancestor's and a node without
children has ``close_seq = open_seq + 1``.

Only shredding runs Python. Navigation, counts and values are Spark
aggregates, joins and windows over the table; all of them partition on the
document key, and windows that scan siblings use running frames so each
partition is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.batches import map_rows
from . import xmldoc

DOC_KEYS = ("msg_id", "revision")
DEFAULT_KINDS = ("document", "element", "data", "cdata")
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

ATTR_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
NODE_COLUMNS = [
    T.StructField("node_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("open_seq", T.LongType()),
    T.StructField("close_seq", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("attrs", ATTR_TYPE),
]
NODE_NAMES = [f.name for f in NODE_COLUMNS]


def fold_ascii(c: Column) -> Column:
    """ASCII-only case folding: A-Z to a-z, every other letter unchanged."""
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def name_matches(name_col: Column, name: str, case_sensitive: bool = True) -> Column:
    if case_sensitive:
        return name_col == F.lit(name)
    return fold_ascii(name_col) == fold_ascii(F.lit(name))


# --------------------------------------------------------------------------
# shredding
# --------------------------------------------------------------------------


def shred_documents(
    docs: DataFrame, keys=DOC_KEYS, text: str = "xml", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Shred well-formed documents into node rows; malformed ones give none.

    ``keys`` identify a document; ``carry`` columns are copied onto every
    node of their document (cheaper than joining them back later).
    """
    keys = list(keys)
    carry = list(carry)
    schema = T.StructType(
        [docs.schema[k] for k in keys] + NODE_COLUMNS + [docs.schema[c] for c in carry]
    )

    def fn(row):
        t = row[text]
        if t is None:
            return
        try:
            nodes = xmldoc.shred(t)
        except xmldoc.XmlReject:
            return
        head = tuple(row[k] for k in keys)
        tail = tuple(row[c] for c in carry)
        for n in nodes:
            yield head + n + tail

    return map_rows(docs.select(*keys, text, *carry), fn, schema, max_rows=8192)


# --------------------------------------------------------------------------
# projections and predicates
# --------------------------------------------------------------------------


def filter_node_kinds(nodes: DataFrame, kinds=DEFAULT_KINDS) -> DataFrame:
    """Keep nodes of the given kinds, columns and numbering unchanged."""
    return nodes.filter(F.col("kind").isin(list(kinds)))


def select_children(
    nodes: DataFrame,
    parents: DataFrame,
    name: str | None = None,
    case_sensitive: bool = True,
    keys=DOC_KEYS,
    kind: str | None = "element",
) -> DataFrame:
    """Children of the given parent nodes, optionally of one name.

    ``parents`` holds the key columns and ``node_id`` of the chosen parents
    (repeats allowed).
    """
    keys = list(keys)
    children = nodes
    if kind is not None:
        children = children.filter(F.col("kind") == kind)
    if name is not None:
        children = children.filter(name_matches(F.col("name"), name, case_sensitive))
    # The chosen parents, keyed by their id, meet the candidate children,
    # keyed by their parent id, in a window over (document, id): no join,
    # and no shuffle when both come from a table partitioned by document.
    marks = parents.select(*keys, F.col("node_id").alias("_id"), F.lit(True).alias("_chosen"))
    kids = children.select("*", F.col("parent_id").alias("_id"), F.lit(None).cast("boolean").alias("_chosen"))
    both = kids.unionByName(marks, allowMissingColumns=True).withColumn(
        "_picked", F.max("_chosen").over(Window.partitionBy(*keys, "_id"))
    )
    return both.filter(F.col("_chosen").isNull() & F.col("_picked")).drop("_id", "_chosen", "_picked")


def explode_attributes(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """One row per attribute of every element, with its 0-based position."""
    return nodes.filter(F.col("kind") == "element").select(
        *keys, "node_id", F.posexplode("attrs").alias("position", "attr")
    ).select(
        *keys, "node_id", F.col("position").cast("int").alias("position"),
        F.col("attr.name").alias("name"), F.col("attr.value").alias("value"),
    )


def attribute_value(attrs: Column, name: str, last: bool = False, case_sensitive: bool = True) -> Column:
    """First (or last) value of the attribute named ``name``; NULL if none."""
    hits = F.filter(attrs, lambda a: name_matches(a["name"], name, case_sensitive))
    return F.try_element_at(hits, F.lit(-1 if last else 1))["value"]


def get_attribute(
    nodes: DataFrame, name: str, last: bool = False, case_sensitive: bool = True, keys=DOC_KEYS
) -> DataFrame:
    """One row per element with the value of one named attribute."""
    return nodes.filter(F.col("kind") == "element").select(
        *keys, "node_id", attribute_value(F.col("attrs"), name, last, case_sensitive).alias("value")
    )


def count_attributes(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """Attributes per node, repeated names counted."""
    return nodes.select(
        *keys, "node_id", F.coalesce(F.size("attrs"), F.lit(0)).cast("int").alias("attributes")
    )


def extract_prolog(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """Per document: declaration attributes, doctype text and the processing
    instructions outside the root, in document order.

    One aggregate over the document's top-level nodes (depth at most 1)."""
    keys = list(keys)
    top = nodes.filter(F.col("depth") <= 1)
    decl = F.col("kind") == "declaration"
    pis = F.array_sort(
        F.collect_list(
            F.when(
                F.col("kind") == "pi",
                F.struct("open_seq", F.concat(F.col("name"), F.lit(" "), F.col("value")).alias("pi")),
            )
        )
    )
    return top.groupBy(*keys).agg(
        F.max(F.when(decl, attribute_value(F.col("attrs"), "version"))).alias("version"),
        F.max(F.when(decl, attribute_value(F.col("attrs"), "encoding"))).alias("encoding"),
        F.max(F.when(decl, attribute_value(F.col("attrs"), "standalone"))).alias("standalone"),
        F.min_by(F.when(F.col("kind") == "doctype", F.col("value")), F.when(F.col("kind") == "doctype", F.col("open_seq"))).alias("doctype"),
        F.transform(pis, lambda s: s["pi"]).alias("pis"),
    )


# --------------------------------------------------------------------------
# counts and values
# --------------------------------------------------------------------------


def count_children(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """Direct children of every node, all kinds, 0 for leaves.

    Each node contributes itself under its own id and one child mark under
    its parent's id; a single aggregate keyed by ``(document, id)`` then
    counts the marks. No join, and no shuffle when the table is already
    partitioned by document."""
    keys = list(keys)
    marks = nodes.select(*keys, F.col("node_id").alias("_id"), F.lit(1).alias("_self"), F.lit(0).alias("_child")).unionByName(
        nodes.filter(F.col("parent_id").isNotNull()).select(
            *keys, F.col("parent_id").alias("_id"), F.lit(0).alias("_self"), F.lit(1).alias("_child")
        )
    )
    counted = marks.groupBy(*keys, "_id").agg(F.max("_self").alias("_self"), F.sum("_child").alias("children"))
    return counted.filter(F.col("_self") == 1).select(
        *keys, F.col("_id").alias("node_id"), F.col("children").cast("bigint").alias("children")
    )


def element_values(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """Each element's value: its first data child in document order, ''
    when none. CDATA children and descendants' text never count.

    Elements and their data children meet in one aggregate keyed by
    ``(document, element id)``: no join."""
    keys = list(keys)
    own = nodes.filter(F.col("kind") == "element").select(
        *keys, F.col("node_id").alias("_id"), F.lit(1).alias("_self"),
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("bigint").alias("open_seq"),
    )
    data = nodes.filter(F.col("kind") == "data").select(
        *keys, F.col("parent_id").alias("_id"), F.lit(0).alias("_self"), "value", "open_seq"
    )
    grouped = own.unionByName(data).groupBy(*keys, "_id").agg(
        F.max("_self").alias("_self"), F.min_by("value", "open_seq").alias("first_value")
    )
    return grouped.filter(F.col("_self") == 1).select(
        *keys, F.col("_id").alias("node_id"), F.coalesce("first_value", F.lit("")).alias("value")
    )


# --------------------------------------------------------------------------
# structural joins and windows
# --------------------------------------------------------------------------


def with_parent(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """Each node with its parent's kind and name (NULL for the document).

    Every node appears once as a child under its parent's id and once as a
    parent under its own id; a window over ``(document, id)`` hands the
    parent's kind and name to its children. No join, and no shuffle when
    the table is already partitioned by document."""
    keys = list(keys)
    as_child = nodes.select(
        *keys, F.col("parent_id").alias("_id"), "node_id", "parent_id", F.lit(False).alias("_is_parent"),
        F.lit(None).cast("string").alias("_kind"), F.lit(None).cast("string").alias("_name"),
    )
    as_parent = nodes.select(
        *keys, F.col("node_id").alias("_id"), F.lit(None).cast("bigint").alias("node_id"),
        F.lit(None).cast("bigint").alias("parent_id"), F.lit(True).alias("_is_parent"),
        F.col("kind").alias("_kind"), F.col("name").alias("_name"),
    )
    w = Window.partitionBy(*keys, "_id")
    both = as_child.unionByName(as_parent).select(
        "*",
        F.max("_kind").over(w).alias("parent_kind"),
        F.max("_name").over(w).alias("parent_name"),
    )
    return both.filter(~F.col("_is_parent")).select(
        *keys, "node_id", "parent_id",
        F.when(F.col("parent_id").isNotNull(), F.col("parent_kind")).alias("parent_kind"),
        F.when(F.col("parent_id").isNotNull(), F.col("parent_name")).alias("parent_name"),
    )


def max_depth(nodes: DataFrame) -> int:
    d = nodes.agg(F.max("depth")).first()[0]
    return int(d or 0)


# Array sizes used for per-node ancestor slots, chosen per document. Deeper
# documents are walked instead, since each slot is a column of its own.
DEPTH_TIERS = (4, 16, 64)


def _levels_for(nodes: DataFrame, levels: int, exprs: dict[str, Column], keys) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("open_seq").rowsBetween(Window.unboundedPreceding, 0)
    out = nodes
    for out_name, expr in exprs.items():
        slots = [
            F.last(F.when(F.col("depth") == k, expr), ignorenulls=True).over(w) for k in range(levels + 1)
        ]
        out = out.withColumn(out_name, F.array(*slots))
    return out


def _levels_by_walk(nodes: DataFrame, exprs: dict[str, Column], keys) -> DataFrame:
    """The same arrays from one walk through each document in order, which keeps
    the values of the open nodes. The time follows the arrays' own length."""
    kept, names = nodes.columns, list(exprs)
    own = nodes.withColumns({f"_own{name}": expr for name, expr in exprs.items()})
    schema = T.StructType(
        [nodes.schema[c] for c in kept] + [T.StructField(name, T.ArrayType(own.schema[f"_own{name}"].dataType)) for name in names]
    )
    last: dict = {}

    def walk(row):
        document = [row[k] for k in keys]
        if last.get("document") != document:
            last.update(document=document, open=[])
        last["open"][row["depth"] :] = [[row[f"_own{name}"] for name in names]]
        yield (*(row[c] for c in kept), *map(list, zip(*last["open"])))

    return map_rows(own.repartition(*keys).sortWithinPartitions(*keys, "open_seq"), walk, schema)


def ancestor_levels(
    nodes: DataFrame, exprs: dict[str, Column], keys=DOC_KEYS, levels: int | None = None
) -> DataFrame:
    """Add, per node, arrays of ancestor-or-self values by depth.

    For depth ``k`` the ancestor of a node is the last node at depth ``k``
    opened at or before it in document order, so one running window per
    document yields every level without a self-join. ``exprs`` maps an
    output name to the value to collect; slot ``k`` holds depth ``k`` and
    slots beyond the node's own depth are to be sliced off by the caller.

    Array sizes follow each document's own depth: documents are grouped
    into tiers (``DEPTH_TIERS``) by their deepest node, so one deep
    document does not make every node of the corpus carry its depth, and those
    deeper than all tiers are walked (``_levels_by_walk``). With
    ``levels`` every document gets ``levels + 1`` slots instead.
    """
    keys = list(keys)
    if levels is not None:
        return _levels_for(nodes, levels, exprs, keys)
    deepest = max_depth(nodes)
    tiers = [t for t in DEPTH_TIERS if t < deepest]
    if deepest <= DEPTH_TIERS[-1]:
        tiers.append(max(deepest, DEPTH_TIERS[0]))
    if len(tiers) == 1:
        return _levels_for(nodes, tiers[0], exprs, keys)
    marked = nodes.withColumn("_doc_depth", F.max("depth").over(Window.partitionBy(*keys)))
    parts, low = [], -1
    for tier in tiers:
        part = marked.filter((F.col("_doc_depth") > low) & (F.col("_doc_depth") <= tier))
        parts.append(_levels_for(part, tier, exprs, keys).drop("_doc_depth"))
        low = tier
    if deepest > low:
        parts.append(_levels_by_walk(marked.filter(F.col("_doc_depth") > low).drop("_doc_depth"), exprs, keys))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_ancestors(nodes: DataFrame, keys=DOC_KEYS, levels: int | None = None) -> DataFrame:
    """Every element with the node ids of its ancestors (document first,
    parent last) and its element path ``/a/b/c``."""
    keyed = ancestor_levels(nodes, {"_ids": F.col("node_id"), "_names": F.col("name")}, keys, levels)
    return keyed.filter(F.col("kind") == "element").select(
        *keys,
        "node_id",
        F.slice("_ids", 1, F.col("depth")).alias("ancestors"),
        F.concat(F.lit("/"), F.array_join(F.slice("_names", 2, F.col("depth")), "/")).alias("path"),
    )


def element_paths(nodes: DataFrame, keys=DOC_KEYS, levels: int | None = None) -> DataFrame:
    """Element rows, all their columns, with their ``path`` (as in
    ``with_ancestors``), from the same running window: no join."""
    keyed = ancestor_levels(nodes, {"_names": F.col("name")}, keys, levels)
    path = F.concat(F.lit("/"), F.array_join(F.slice("_names", 2, F.col("depth")), "/"))
    return keyed.filter(F.col("kind") == "element").withColumn("path", path).drop("_names")


def child_summary(nodes: DataFrame, keys=DOC_KEYS) -> DataFrame:
    """Per node: ``element_children`` (how many children are elements),
    ``children`` (all kinds) and ``first_data`` (value of the first data
    child in document order, NULL if none), from one aggregate keyed by
    ``(document, id)`` over the nodes and their child marks: no join."""
    keys = list(keys)
    own = nodes.select(
        *keys, F.col("node_id").alias("_id"), F.lit(1).alias("_self"), F.lit(0).alias("_el"),
        F.lit(0).alias("_child"), F.lit(None).cast("string").alias("_value"), F.lit(None).cast("bigint").alias("_seq"),
    )
    kids = nodes.filter(F.col("parent_id").isNotNull()).select(
        *keys, F.col("parent_id").alias("_id"), F.lit(0).alias("_self"),
        F.when(F.col("kind") == "element", 1).otherwise(0).alias("_el"), F.lit(1).alias("_child"),
        F.when(F.col("kind") == "data", F.col("value")).alias("_value"),
        F.when(F.col("kind") == "data", F.col("open_seq")).alias("_seq"),
    )
    agg = own.unionByName(kids).groupBy(*keys, "_id").agg(
        F.max("_self").alias("_self"),
        F.sum("_el").cast("bigint").alias("element_children"),
        F.sum("_child").cast("bigint").alias("children"),
        F.min_by("_value", "_seq").alias("first_data"),
    )
    return agg.filter(F.col("_self") == 1).select(
        *keys, F.col("_id").alias("node_id"), "element_children", "children", "first_data"
    )


def pick_child(
    nodes: DataFrame, name: str, last: bool = False, case_sensitive: bool = True, keys=DOC_KEYS
) -> DataFrame:
    """Per parent, its first (or last) child element named ``name``; one
    aggregate with map-side combining on ``(document, parent)``."""
    keys = list(keys)
    kids = nodes.filter((F.col("kind") == "element") & name_matches(F.col("name"), name, case_sensitive))
    pick = F.max_by if last else F.min_by
    return kids.groupBy(*keys, "parent_id").agg(pick("node_id", "open_seq").alias("child_id"))


def with_siblings(
    nodes: DataFrame, name: str | None = None, case_sensitive: bool = True, keys=DOC_KEYS
) -> DataFrame:
    """Nearest earlier and later sibling of every node (document node
    excluded), and the nearest ones that are elements named ``name``.

    Both directions use running frames (the later one over the reversed
    order), so each sibling group is scanned in one pass."""
    keys = list(keys)
    part = Window.partitionBy(*keys, "parent_id")
    fwd = part.orderBy("open_seq")
    rev = part.orderBy(F.desc("open_seq"))
    before = fwd.rowsBetween(Window.unboundedPreceding, -1)
    after = rev.rowsBetween(Window.unboundedPreceding, -1)
    df = nodes.filter(F.col("parent_id").isNotNull()).select(*keys, "node_id", "parent_id", "open_seq", "kind", "name")
    df = df.withColumn("prev_id", F.lag("node_id").over(fwd)).withColumn("next_id", F.lead("node_id").over(fwd))
    if name is None:
        return df.select(*keys, "node_id", "prev_id", "next_id")
    named = F.when((F.col("kind") == "element") & name_matches(F.col("name"), name, case_sensitive), F.col("node_id"))
    df = df.withColumn("prev_named_id", F.last(named, ignorenulls=True).over(before))
    df = df.withColumn("next_named_id", F.last(named, ignorenulls=True).over(after))
    return df.select(*keys, "node_id", "prev_id", "next_id", "prev_named_id", "next_named_id")


def with_adjacent_attributes(nodes: DataFrame, name: str = "at", keys=DOC_KEYS) -> DataFrame:
    """Each attribute with its neighbours' names and the position of the
    nearest later attribute named ``name``.

    An attribute list is one array inside one row, so neighbours come from
    array indexing: no shuffle at all."""
    keys = list(keys)
    el = nodes.filter(F.col("kind") == "element").select(*keys, "node_id", "attrs")
    exploded = el.select(*keys, "node_id", "attrs", F.posexplode("attrs").alias("position", "attr"))
    n = F.size("attrs")
    pos = F.col("position")
    later = F.filter(
        F.sequence(pos + 1, F.greatest(n - 1, pos + 1)),
        lambda i: (i < n) & (F.element_at(F.col("attrs"), i + 1)["name"] == F.lit(name)),
    )
    return exploded.select(
        *keys,
        "node_id",
        pos.cast("int").alias("position"),
        F.when(pos > 0, F.element_at(F.col("attrs"), pos)["name"]).alias("prev_name"),
        F.when(pos + 1 < n, F.element_at(F.col("attrs"), pos + 2)["name"]).alias("next_name"),
        F.try_element_at(later, F.lit(1)).cast("int").alias("next_at_position"),
    )


def nearest_named_attributes(nodes: DataFrame, name: str, case_sensitive: bool = True, keys=DOC_KEYS) -> DataFrame:
    """Each attribute with the positions of the nearest attributes named
    ``name`` before and after it in the same element, NULL if none.

    The matching positions are found once per element, inside its own row."""
    hits = F.filter(
        F.transform("attrs", lambda a, i: F.when(name_matches(a["name"], name, case_sensitive), i)), lambda i: i.isNotNull()
    )
    el = nodes.filter(F.col("kind") == "element").select(*keys, "node_id", hits.alias("hits"), F.posexplode("attrs").alias("position", "attr"))
    return el.select(
        *keys, "node_id", "position",
        F.array_max(F.filter("hits", lambda i: i < F.col("position"))).alias("prev_position"),
        F.array_min(F.filter("hits", lambda i: i > F.col("position"))).alias("next_position"),
    )


def extract_subtrees(nodes: DataFrame, root_where: Column, keys=DOC_KEYS, levels: int | None = None) -> DataFrame:
    """Copy each selected node and its descendants out as a document of its
    own, renumbered from 0 in preorder.

    Subtree membership comes from the running ancestor window (each node
    learns which of its ancestors-or-self are roots), so no range join over
    roots x nodes is needed; nested roots give one copy per root.
    """
    keys = list(keys)
    marked = nodes.withColumn("_is_root", root_where)
    lv = ancestor_levels(
        marked,
        {"_roots": F.when(F.col("_is_root"), F.struct(F.col("node_id").alias("id"), F.col("depth").alias("d")))
         .otherwise(F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("int").alias("d")))},
        keys,
        levels,
    )
    own_roots = F.filter(F.slice("_roots", 1, F.col("depth") + 1), lambda r: r["id"].isNotNull())
    copies = lv.select(
        *keys, "node_id", "parent_id", "open_seq", "depth", "kind", "name", "value", "attrs",
        F.explode(own_roots).alias("_root"),
    ).select(
        *keys, F.col("_root.id").alias("root_id"), "node_id", "parent_id", "open_seq",
        (F.col("depth") - F.col("_root.d")).cast("int").alias("new_depth"),
        "kind", "name", "value", "attrs",
    )
    w = Window.partitionBy(*keys, "root_id").orderBy("open_seq")
    numbered = copies.withColumn("new_node_id", (F.row_number().over(w) - 1).cast("bigint"))
    # Each copy meets its parent's copy in a window over (document, root,
    # parent id): the copy keyed by its own id carries its new id to the
    # child marks keyed by their parent id. No join.
    as_parent = numbered.select(
        *keys, "root_id", F.col("node_id").alias("_id"), F.col("new_node_id").alias("_pid_new"),
        F.lit(True).alias("_is_parent"),
    )
    as_child = numbered.select("*", F.col("parent_id").alias("_id"), F.lit(None).cast("bigint").alias("_pid_new"),
                               F.lit(False).alias("_is_parent"))
    per_parent = Window.partitionBy(*keys, "root_id", "_id")
    out = (
        as_child.unionByName(as_parent, allowMissingColumns=True)
        .withColumn("new_parent_id", F.max("_pid_new").over(per_parent))
        .filter(~F.col("_is_parent"))
    )
    return out.select(
        *keys, "root_id", "new_node_id",
        F.when(F.col("node_id") == F.col("root_id"), F.lit(None).cast("bigint")).otherwise(F.col("new_parent_id")).alias("new_parent_id"),
        "new_depth", "kind", "name", "value", "attrs",
    )
