"""Operator options beyond the registered jobs' settings, against brute
force, plus round-trip properties."""

import time
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from xmlyard.operators import edits, nodes as N, xmldoc
from xmlyard.operators.serialize import serialize_nodes

DOC = ('<r a="1" b="2" a="3"><x>1</x><X/><y k="v"><x/>t<z/></y><x q="1" r="2">2</x></r>').replace(' a="3"', ' c="3"')


def shred(spark, text):
    return N.shred_documents(spark.createDataFrame([(1, 1, text)], "msg_id bigint, revision int, xml string"))


def by_open(df):
    return sorted(df.collect(), key=lambda r: r.open_seq)


def same_tree(got_rows, text):
    expected = xmldoc.shred(text)
    rows = sorted(got_rows, key=lambda r: r.open_seq)
    assert [(r.open_seq, r.close_seq, r.depth, r.kind, r.name, r.value) for r in rows] == [
        (n[2], n[3], n[4], n[5], n[6], n[7]) for n in expected]
    opens = {r.node_id: r.open_seq for r in rows}
    exp_opens = {n[0]: n[2] for n in expected}
    assert [opens.get(r.parent_id) for r in rows] == [exp_opens.get(n[1]) for n in expected]


def test_insert_first_and_last_child(spark):
    nodes = shred(spark, "<r><y>t</y><y/></r>")
    hit = F.col("name") == "y"
    first = edits.insert_nodes(nodes, hit, "<n>1</n>", "first").collect()
    same_tree(first, "<r><y><n>1</n>t</y><y><n>1</n></y></r>")
    last = edits.insert_nodes(nodes, hit, "<n>1</n>", "last").collect()
    same_tree(last, "<r><y>t<n>1</n></y><y><n>1</n></y></r>")


def test_insert_into_odd_documents(spark):
    # made-up documents: one without a key, one given twice, one without text, one without a match
    docs = spark.createDataFrame(
        [(None, 1, "<r><y>t</y><y/></r>"), (2, 1, "<r><y/></r>"), (2, 1, "<r><y/></r>"), (3, 1, None), (4, 1, "<r/>")],
        "msg_id bigint, revision int, xml string")
    rows = edits.insert_nodes(N.shred_documents(docs), F.col("name") == "y", "<n>1</n>").collect()
    same_tree([r for r in rows if r.msg_id is None], "<r><n>1</n><y>t</y><n>1</n><y/></r>")
    same_tree([r for r in rows if r.msg_id == 4], "<r/>")
    # Rows of the same node become one; each of them gets its copy of the fragment.
    assert sorted(r.node_id for r in rows if r.msg_id == 2) == [0, 1, 2, 3, 4, 5, 6]
    assert {r.msg_id for r in rows} == {None, 2, 4}


def test_remove_scopes(spark):
    nodes = shred(spark, "<r><y>t<a/><b>u</b></y><z/></r>")
    hit = F.col("name") == "y"
    def names(df):
        return [(r.kind, r.name, r.value) for r in by_open(df)]
    assert names(edits.remove_nodes(nodes, hit, "children")) == [
        ("document", "", ""), ("element", "r", ""), ("element", "y", ""), ("element", "z", "")]
    assert names(edits.remove_nodes(nodes, hit, "first_child"))[3:] == [
        ("element", "a", ""), ("element", "b", ""), ("data", "", "u"), ("element", "z", "")]
    assert [n[1] for n in names(edits.remove_nodes(nodes, hit, "last_child"))] == ["", "r", "y", "", "a", "z"]
    assert [n[1] for n in names(edits.remove_nodes(nodes, hit, "node"))] == ["", "r", "z"]


def test_remove_children_of_odd_documents(spark):
    # made-up documents: matches inside matches, one without a key, one given twice, one without text
    docs = spark.createDataFrame(
        [(None, 1, "<r><y>t<y><a/></y></y><!--c--><y/></r>"), (2, 1, "<y><y>t</y><z/></y>"), (2, 1, "<y><y>t</y><z/></y>"),
         (3, 1, None)], "msg_id bigint, revision int, xml string")
    left = edits.remove_nodes(N.shred_documents(docs), F.col("name") == "y", "children")
    assert sorted((r.msg_id or 0, r.open_seq, r.kind, r.name) for r in left.collect()) == [
        (0, 0, "document", ""), (0, 1, "element", "r"), (0, 2, "element", "y"), (0, 10, "comment", ""), (0, 12, "element", "y"),
        (2, 0, "document", ""), (2, 0, "document", ""), (2, 1, "element", "y"), (2, 1, "element", "y")]


def test_print_odd_documents(spark):
    # made-up documents: one without a key, one given twice, one without text, one not well-formed
    docs = spark.createDataFrame(
        [(None, 1, "<r><b>t</b>u<c/></r>"), (2, 1, "<r><a>t</a></r>"), (2, 1, "<r><a>t</a></r>"), (3, 1, None), (4, 1, "<r>")],
        "msg_id bigint, revision int, xml string")
    nodes = N.shred_documents(docs)
    printed = {r.msg_id: r.xml for r in serialize_nodes(nodes).collect()}
    assert printed.keys() == {None, 2} and printed[None] == "<r>\n\t<b>t</b>\n\tu\n\t<c/>\n</r>\n\n"
    assert printed[2].count("<r>") == printed[2].count("</r>") == 2 and printed[2].count("\t\tt\n") == 2
    # Text whose element was taken out of the table doesn't count as a child of what is left.
    unwrapped = serialize_nodes(nodes.filter("msg_id IS NULL AND name != 'b'")).first().xml
    assert unwrapped == "<r>\n\tu\n\t<c/>\n</r>\n\n"


def test_attribute_scopes_and_positions(spark):
    nodes = shred(spark, '<r a="1" b="2" c="3"/>').filter("kind = 'element'")
    def attrs(df):
        return [tuple(a) for a in df.first().attrs]
    hit = F.lit(True)
    assert attrs(edits.remove_attributes(nodes, hit, scope="first")) == [("b", "2"), ("c", "3")]
    assert attrs(edits.remove_attributes(nodes, hit, scope="last")) == [("a", "1"), ("b", "2")]
    assert attrs(edits.remove_attributes(nodes, hit, scope="all")) == []
    assert attrs(edits.remove_attributes(nodes, hit, "b")) == [("a", "1"), ("c", "3")]
    assert attrs(edits.insert_attributes(nodes, hit, "n", F.lit("v"), "first"))[0] == ("n", "v")
    assert attrs(edits.insert_attributes(nodes, hit, "n", F.lit("v"), "before", before="c")) == [
        ("a", "1"), ("b", "2"), ("n", "v"), ("c", "3")]
    assert attrs(edits.insert_attributes(nodes, hit, "n", F.lit("v"), "before", before="zz"))[-1] == ("n", "v")
    renamed = edits.update_attributes(nodes, hit, "b", "bb", lambda v: F.concat(v, F.lit("!")))
    assert attrs(renamed) == [("a", "1"), ("bb", "2!"), ("c", "3")]


def test_navigation_options(spark):
    nodes = shred(spark, DOC)
    rows = {r.node_id: r for r in nodes.collect()}
    first = {r.parent_id: r.child_id for r in N.pick_child(nodes, "x", last=False).collect()}
    last = {r.parent_id: r.child_id for r in N.pick_child(nodes, "x", last=True).collect()}
    folded = {r.parent_id: r.child_id for r in N.pick_child(nodes, "x", last=True, case_sensitive=False).collect()}
    root = next(i for i, r in rows.items() if r.name == "r")
    kids = sorted((r for r in rows.values() if r.parent_id == root), key=lambda r: r.open_seq)
    xs = [r.node_id for r in kids if r.name == "x"]
    assert first[root] == xs[0] and last[root] == xs[-1]
    assert folded[root] == xs[-1]
    folded_first = {r.parent_id: r.child_id for r in N.pick_child(nodes, "x", last=False, case_sensitive=False).collect()}
    assert folded_first[root] == xs[0]
    got = {r.node_id: r.value for r in N.get_attribute(nodes, "Q", case_sensitive=False).collect()}
    assert got[xs[-1]] == "1" and got[root] is None
    sel = N.select_children(nodes, nodes.filter(F.col("name") == "r"), "X", case_sensitive=False)
    assert sorted(r.node_id for r in sel.collect()) == sorted(r.node_id for r in kids if r.name.lower() == "x")
    sel_any = N.select_children(nodes, nodes.filter(F.col("name") == "y"), kind=None)
    assert len(sel_any.collect()) == 3


text_strategy = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30)


xml_name = st.sampled_from(["a", "b", "c:d", "e"])
xml_text = st.text(alphabet="xy <>&\"'é", min_size=1, max_size=6).filter(lambda s: s.strip(" ") != "")


@st.composite
def documents(draw, depth=0):
    name = draw(xml_name)
    attrs = draw(st.dictionaries(st.sampled_from(["k", "l", "m"]), xml_text, max_size=2))
    attr_text = "".join(f' {k}="{xmldoc_escape(v)}"' for k, v in attrs.items())
    children = []
    if depth < 3:
        for _ in range(draw(st.integers(0, 3))):
            kind = draw(st.sampled_from(["el", "text", "comment", "cdata"]))
            if kind == "el":
                children.append(draw(documents(depth=depth + 1)))
            elif kind == "text":
                children.append(xmldoc_escape(draw(xml_text)))
            elif kind == "comment":
                children.append("<!--c-->")
            else:
                children.append("<![CDATA[x<y]]>")
    return f"<{name}{attr_text}>{''.join(children)}</{name}>"


def xmldoc_escape(v):
    return v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def structure(nodes):
    return [(n[0], n[1], n[4], n[5], n[6], tuple(n[8])) for n in nodes if n[5] != "data"]


@settings(max_examples=5, deadline=None)
@given(st.lists(documents(), min_size=1, max_size=15))
def test_printing_then_shredding_keeps_the_tree(spark, docs):
    df = spark.createDataFrame([(i, 1, d) for i, d in enumerate(docs)], "msg_id bigint, revision int, xml string")
    printed = {r.msg_id: r.xml for r in serialize_nodes(N.shred_documents(df)).collect()}
    for i, d in enumerate(docs):
        before, after = xmldoc.shred(d), xmldoc.shred(printed[i])
        assert structure(before) == structure(after)
        strip = lambda ns: [n[7].strip(" \t\n") for n in ns if n[5] == "data"]
        assert strip(before) == strip(after)


def test_ancestors_with_deep_and_shallow_documents(spark):
    deep = "".join(f"<d{i}>" for i in range(40)) + "x" + "".join(f"</d{i}>" for i in reversed(range(40)))
    docs = spark.createDataFrame([(1, 1, deep), (2, 1, "<a><b><c/></b></a>")], "msg_id bigint, revision int, xml string")
    nodes = N.shred_documents(docs)
    got = {(r.msg_id, r.node_id): (list(r.ancestors), r.path) for r in N.with_ancestors(nodes).collect()}
    assert got[(1, 40)] == (list(range(40)), "/" + "/".join(f"d{i}" for i in range(40)))
    assert got[(2, 3)] == ([0, 1, 2], "/a/b/c")
    sub = N.extract_subtrees(nodes, F.col("name") == "d30").collect()
    assert sorted(r.new_depth for r in sub) == list(range(11))


def test_one_very_deep_document_costs_little(spark):
    n = 2_000
    deep = "".join(f"<d{i}>" for i in range(n)) + "x" + "".join(f"</d{i}>" for i in reversed(range(n)))
    docs = spark.createDataFrame([(1, 1, deep)] + [(i, 1, "<a><b><c/></b></a>") for i in range(2, 20)], "msg_id bigint, revision int, xml string")
    nodes = N.shred_documents(docs, N.DOC_KEYS, "xml").cache()
    started = time.time()
    rows = N.with_ancestors(nodes).collect()
    assert time.time() - started < 40
    found = {(r["msg_id"], r["node_id"]): r for r in rows}
    assert len(found) == n + 18 * 3
    assert found[1, n]["ancestors"] == list(range(n)) and found[1, n]["path"] == "".join(f"/d{i}" for i in range(n))
    assert found[5, 3]["ancestors"] == [0, 1, 2] and found[5, 3]["path"] == "/a/b/c"
    copies = N.extract_subtrees(nodes, F.col("name").isin("d1990", "b")).filter("msg_id < 3").collect()
    assert sorted((r["msg_id"], r["new_node_id"], r["new_parent_id"]) for r in copies if r["msg_id"] == 2) == [(2, 0, None), (2, 1, 0)]
    assert [r["new_depth"] for r in sorted(copies, key=lambda r: r["new_node_id"]) if r["msg_id"] == 1] == list(range(11))
