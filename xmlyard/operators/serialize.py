"""Print the node table back as XML text, one string per document.

Layout: one node per line, one tab of indent per depth below 1, a newline
after every node and one more after the document; ``<a/>`` for an element
without children; an element whose only child is a data node prints it
inline. Attribute values take double quotes unless they contain one.

Each node contributes an opening and (for elements with children and the
document) a closing token keyed by ``open_seq``/``close_seq``; the tokens
of a document are concatenated in sequence order by one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import escape_text, quote_attribute
from .nodes import DOC_KEYS


def serialize_nodes(nodes: DataFrame, keys=DOC_KEYS, text_quotes: bool = False) -> DataFrame:
    """One XML text per document. ``text_quotes`` also escapes quote
    characters in element text (the default escapes ``& < >`` only)."""
    keys = list(keys)
    # Every node stands under its parent's id as a child and, unless it is text,
    # under its own id as well. One window over (document, id) then gives a
    # node its number of children and its first child, and a text the number of
    # children of its parent. Both rows come from one, so that the table is
    # shuffled once. Text prints from its row as a child, all else from its own.
    own = F.col("_own")
    is_text = F.col("kind").eqNullSafe("data")
    prints = own | is_text
    rows = (
        nodes.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("_own"))
        .filter(~(own & is_text))
        .select(
            *keys, "_own", "kind", "open_seq", F.when(own, F.col("node_id")).otherwise(F.col("parent_id")).alias("_id"),
            *[F.when(prints, F.col(c)).alias(c) for c in ("close_seq", "depth", "name", "value", "attrs")],
        )
    )
    per_id = Window.partitionBy(*keys, "_id")
    first_child = F.min_by(F.when(~own, F.struct("kind", "value")), F.when(~own, F.col("open_seq"))).over(per_id)
    n = rows.select("*", F.count(F.when(~own, F.lit(1))).over(per_id).alias("_n"), first_child.alias("_first")).filter(prints)

    indent = F.repeat(F.lit("\t"), F.greatest(F.col("depth") - 1, F.lit(0)))
    attrs = F.array_join(
        F.transform("attrs", lambda a: F.concat(F.lit(" "), a["name"], F.lit("="), quote_attribute(a["value"]))), ""
    )

    def esc(c):
        return escape_text(c, quotes=text_quotes)

    kind = F.col("kind")
    childless = F.col("_n") == 0
    inline = (F.col("_n") == 1) & (F.col("_first.kind") == "data")
    open_el = F.concat(indent, F.lit("<"), F.col("name"), attrs)
    opening = (
        F.when((kind == "element") & childless, F.concat(open_el, F.lit("/>\n")))
        .when((kind == "element") & inline,
              F.concat(open_el, F.lit(">"), esc(F.col("_first.value")), F.lit("</"), F.col("name"), F.lit(">\n")))
        .when(kind == "element", F.concat(open_el, F.lit(">\n")))
        .when((kind == "data") & (F.col("_n") == 1), F.lit(None))
        .when(kind == "data", F.concat(indent, esc(F.col("value")), F.lit("\n")))
        .when(kind == "cdata", F.concat(indent, F.lit("<![CDATA["), F.col("value"), F.lit("]]>\n")))
        .when(kind == "comment", F.concat(indent, F.lit("<!--"), F.col("value"), F.lit("-->\n")))
        .when(kind == "pi", F.concat(indent, F.lit("<?"), F.col("name"), F.lit(" "), F.col("value"), F.lit("?>\n")))
        .when(kind == "declaration", F.concat(indent, F.lit("<?xml"), attrs, F.lit("?>\n")))
        .when(kind == "doctype", F.concat(indent, F.lit("<!DOCTYPE "), F.col("value"), F.lit(">\n")))
    )
    closing = (
        F.when((kind == "element") & ~childless & ~inline, F.concat(indent, F.lit("</"), F.col("name"), F.lit(">\n")))
        .when(kind == "document", F.lit("\n"))
    )
    tokens = n.select(
        *keys,
        F.explode(F.array(
            F.struct(F.col("open_seq").alias("seq"), opening.alias("tok")),
            F.struct(F.col("close_seq").alias("seq"), closing.alias("tok")),
        )).alias("t"),
    ).filter(F.col("t.tok").isNotNull())
    return tokens.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("t")), lambda t: t["tok"]), "").alias("xml")
    )
