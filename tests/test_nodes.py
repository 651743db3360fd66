"""Node-table operators compared with a plain Python walk over the same
documents' nodes."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from message_data import MESSAGES, write_tables

from xmlyard.operators import xmldoc
from xmlyard.plans import messages as M

GOOD = {(1, 1), (1, 2), (2, 1), (4, 1), (6, 1)}


@pytest.fixture(scope="module", params=["made_up", "sf0.001", "odd"])
def case(request, spark, tmp_path_factory, data_dir):
    if request.param == "made_up":
        path = str(tmp_path_factory.mktemp("messages"))
        write_tables(spark, path)
        return path, MESSAGES
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables beside the scale folders")
    table = pq.read_table(f"{path}/xml_messages.parquet").to_pylist()
    rows = [(r["msg_id"], r["revision"], r["received_at"], r["source"], r["xml"]) for r in table]
    return path, rows


@pytest.fixture(scope="module")
def folder(case):
    return case[0]


@pytest.fixture(scope="module")
def docs(case):
    """Brute force: per (msg_id, revision) the latest delivery's nodes as
    dicts."""
    best = {}
    for msg_id, rev, received, _, xml in case[1]:
        key = (msg_id, rev)
        if key not in best or (received, xml) > best[key]:
            best[key] = (received, xml)
    out = {}
    for key, (_, xml) in best.items():
        try:
            nodes = xmldoc.shred(xml)
        except xmldoc.XmlReject:
            continue
        names = ("node_id", "parent_id", "open_seq", "close_seq", "depth", "kind", "name", "value", "attrs")
        out[key] = [dict(zip(names, n)) for n in nodes]
    if case[1] is MESSAGES:
        assert set(out) == GOOD
    return out


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def children(nodes):
    kids = defaultdict(list)
    for n in sorted(nodes, key=lambda n: n["open_seq"]):
        if n["parent_id"] is not None:
            kids[n["parent_id"]].append(n)
    return kids


def test_shred_nodes(spark, folder, docs):
    got = rows(M.shred_nodes(spark, folder), "msg_id", "revision", "node_id", "parent_id", "open_seq", "close_seq",
               "depth", "kind", "name", "value")
    expected = sorted((k[0], k[1], n["node_id"], n["parent_id"], n["open_seq"], n["close_seq"], n["depth"], n["kind"],
                       n["name"], n["value"]) for k, ns in docs.items() for n in ns)
    assert got == expected


def test_filter_node_kinds(spark, folder, docs):
    got = rows(M.filter_node_kinds(spark, folder), "msg_id", "revision", "node_id", "kind")
    expected = sorted((k[0], k[1], n["node_id"], n["kind"]) for k, ns in docs.items() for n in ns
                      if n["kind"] in ("document", "element", "data", "cdata"))
    assert got == expected


def test_count_children_and_attributes(spark, folder, docs):
    got = rows(M.count_children(spark, folder), "msg_id", "revision", "node_id", "children")
    expected = []
    for k, ns in docs.items():
        kids = children(ns)
        expected += [(k[0], k[1], n["node_id"], len(kids[n["node_id"]])) for n in ns]
    assert got == sorted(expected)
    got = rows(M.count_attributes(spark, folder), "msg_id", "revision", "node_id", "attributes")
    assert got == sorted((k[0], k[1], n["node_id"], len(n["attrs"])) for k, ns in docs.items() for n in ns)


def test_element_values(spark, folder, docs):
    got = rows(M.element_values(spark, folder), "msg_id", "revision", "node_id", "value")
    expected = []
    for k, ns in docs.items():
        kids = children(ns)
        for n in ns:
            if n["kind"] == "element":
                data = [c["value"] for c in kids[n["node_id"]] if c["kind"] == "data"]
                expected.append((k[0], k[1], n["node_id"], data[0] if data else ""))
    assert got == sorted(expected)


def test_with_parent(spark, folder, docs):
    got = rows(M.with_parent(spark, folder), "msg_id", "revision", "node_id", "parent_kind", "parent_name")
    expected = []
    for k, ns in docs.items():
        by_id = {n["node_id"]: n for n in ns}
        for n in ns:
            p = by_id.get(n["parent_id"])
            expected.append((k[0], k[1], n["node_id"], p and p["kind"], p and p["name"]))
    assert got == sorted(expected)


def ancestors_of(by_id, n):
    chain = []
    p = n["parent_id"]
    while p is not None:
        chain.append(p)
        p = by_id[p]["parent_id"]
    return chain[::-1]


def test_with_ancestors(spark, folder, docs):
    got = sorted((r.msg_id, r.revision, r.node_id, tuple(r.ancestors), r.path)
                 for r in M.with_ancestors(spark, folder).collect())
    expected = []
    for k, ns in docs.items():
        by_id = {n["node_id"]: n for n in ns}
        for n in ns:
            if n["kind"] == "element":
                chain = ancestors_of(by_id, n)
                names = [by_id[a]["name"] for a in chain if by_id[a]["kind"] == "element"] + [n["name"]]
                expected.append((k[0], k[1], n["node_id"], tuple(chain), "/" + "/".join(names)))
    assert got == sorted(expected)


def test_pick_child_and_select_children(spark, folder, docs):
    got = rows(M.pick_child(spark, folder), "msg_id", "revision", "parent_id", "child_id")
    expected = []
    for k, ns in docs.items():
        for pid, kids in children(ns).items():
            named = [c["node_id"] for c in kids if c["kind"] == "element" and c["name"] == "tag"]
            if named:
                expected.append((k[0], k[1], pid, named[-1]))
    assert got == sorted(expected)
    got = rows(M.select_children(spark, folder), "msg_id", "revision", "parent_id", "node_id", "name")
    expected = []
    for k, ns in docs.items():
        kids = children(ns)
        for n in ns:
            if n["depth"] == 1 and n["kind"] == "element":
                expected += [(k[0], k[1], n["node_id"], c["node_id"], c["name"]) for c in kids[n["node_id"]]
                             if c["kind"] == "element" and c["name"].lower() == "tags"]
    assert got == sorted(expected)


def test_with_siblings(spark, folder, docs):
    got = rows(M.with_siblings(spark, folder), "msg_id", "revision", "node_id", "prev_id", "next_id",
               "prev_named_id", "next_named_id")
    expected = []
    for k, ns in docs.items():
        for kids in children(ns).values():
            for i, c in enumerate(kids):
                before = [s["node_id"] for s in kids[:i] if s["kind"] == "element" and s["name"] == "tag"]
                after = [s["node_id"] for s in kids[i + 1:] if s["kind"] == "element" and s["name"] == "tag"]
                expected.append((k[0], k[1], c["node_id"], kids[i - 1]["node_id"] if i else None,
                                 kids[i + 1]["node_id"] if i + 1 < len(kids) else None,
                                 before[-1] if before else None, after[0] if after else None))
    assert got == sorted(expected)


def test_attributes(spark, folder, docs):
    got = rows(M.explode_attributes(spark, folder), "msg_id", "revision", "node_id", "position", "name", "value")
    expected = sorted((k[0], k[1], n["node_id"], i, a, v) for k, ns in docs.items() for n in ns
                      if n["kind"] == "element" for i, (a, v) in enumerate(n["attrs"]))
    assert got == expected
    got = rows(M.with_adjacent_attributes(spark, folder), "msg_id", "revision", "node_id", "position", "prev_name",
               "next_name", "next_at_position")
    expected = []
    for k, ns in docs.items():
        for n in ns:
            if n["kind"] != "element":
                continue
            names = [a for a, _ in n["attrs"]]
            for i, a in enumerate(names):
                later = [j for j in range(i + 1, len(names)) if names[j] == "at"]
                expected.append((k[0], k[1], n["node_id"], i, names[i - 1] if i else None,
                                 names[i + 1] if i + 1 < len(names) else None, later[0] if later else None))
    assert got == sorted(expected)
    got = rows(M.get_attribute(spark, folder), "msg_id", "revision", "node_id", "value")
    expected = sorted((k[0], k[1], n["node_id"], next((v for a, v in n["attrs"] if a == "currency"), None))
                      for k, ns in docs.items() for n in ns if n["kind"] == "element")
    assert got == expected


def test_extract_prolog(spark, case, folder):
    if case[1] is not MESSAGES:
        pytest.skip("expected values are stated for the made-up feed")
    got = {(r.msg_id, r.revision): r for r in M.extract_prolog(spark, folder).collect()}
    assert set(got) == GOOD
    r = got[(1, 2)]
    assert (r.version, r.encoding, r.standalone, r.doctype, list(r.pis)) == ("1.0", "UTF-8", "yes", "event", ["trace on"])
    r = got[(2, 1)]
    assert (r.version, r.doctype, list(r.pis)) == (None, None, [])


def test_extract_subtrees(spark, folder, docs):
    got = rows(M.extract_subtrees(spark, folder), "msg_id", "revision", "root_id", "new_node_id", "new_parent_id",
               "new_depth", "kind", "name", "value")
    expected = []
    for k, ns in docs.items():
        for root in ns:
            if root["kind"] == "element" and root["name"] == "tags":
                sub = sorted((n for n in ns if root["open_seq"] <= n["open_seq"] < root["close_seq"]),
                             key=lambda n: n["open_seq"])
                new_id = {n["node_id"]: i for i, n in enumerate(sub)}
                for n in sub:
                    expected.append((k[0], k[1], root["node_id"], new_id[n["node_id"]],
                                     None if n is root else new_id[n["parent_id"]], n["depth"] - root["depth"],
                                     n["kind"], n["name"], n["value"]))
    assert got == sorted(expected) and expected


def test_mixed_content_text(spark, case, folder):
    if case[1] is not MESSAGES:
        pytest.skip("expected values are stated for the made-up feed")
    got = {(r.msg_id, r.revision, r.name): r.text for r in M.mixed_content_text(spark, folder).collect()}
    assert got[(1, 1, "note")] == "see bold and <raw> text"


def test_profiles(spark, case, folder, docs):
    if case[1] is not MESSAGES:
        pytest.skip("expected values are stated for the made-up feed")
    prof = {r.path: r for r in M.element_path_profile(spark, folder).collect()}
    assert prof["/event"].occurrences == 5 and prof["/event"].documents == 5
    assert prof["/event/tags/tag"].occurrences == 4 and prof["/event/tags/tag"].max_per_document == 2
    assert prof["/event/tags"].empty == 1
    leaf = {r.path: r for r in M.leaf_value_profile(spark, folder).collect()}
    assert "/event/tags" in leaf and "/event" not in leaf
    assert (leaf["/event/amount"].values, leaf["/event/amount"].numeric) == (3, 1)
    assert leaf["/event/props"].blank == 1
