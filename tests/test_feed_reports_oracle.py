"""Nested events, revision changes, the order table and the spec reports over
the real tables, compared with independent brute force (minidom, zipfile)."""

import io
import os
import struct
import zipfile
from collections import Counter, defaultdict
from xml.dom import Node, expatbuilder

import pyarrow.parquet as pq
import pytest
from test_messages_oracle import strict_tree
from test_orders_oracle import SPACE, cast, parse, unpack

from xmlyard.plans import landing, messages, spec_audit


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables beside the scale folders")
    return path


@pytest.fixture(scope="module")
def documents(folder):
    """(msg_id, revision) to the root node of its well-formed document."""
    best = {}
    for r in pq.read_table(f"{folder}/xml_messages.parquet").to_pylist():
        key, value = (r["msg_id"], r["revision"]), (r["received_at"], r["xml"])
        best[key] = max(best.get(key, value), value)
    texts = {k: v[1].removeprefix("﻿") for k, v in best.items()}
    return {k: expatbuilder.parseString(t.encode(), namespaces=False).documentElement
            for k, t in texts.items() if strict_tree(t) is not None}


def children(node, name=None):
    return [c for c in node.childNodes if c.nodeType == Node.ELEMENT_NODE and name in (None, c.tagName)]


def text(node, blank_runs=True):
    return "".join(c.data for c in node.childNodes if c.nodeType == Node.CDATA_SECTION_NODE
                   or c.nodeType == Node.TEXT_NODE and (blank_runs or c.data.strip(SPACE)))


def test_nested_events(spark, folder, documents):
    def shown(node):
        return text(node) if text(node).strip(SPACE) else ""

    def attr(node, name):
        return node.getAttribute(name) if node.hasAttribute(name) else None

    def first(root, name, name_attr):
        return next(((attr(c, name_attr), shown(c)) for c in children(root, name)), None)

    expected = {
        key: (*(attr(root, a) for a in ("id", "type", "user", "at")), first(root, "device", "os"),
              first(root, "amount", "currency"), next((shown(c) for c in children(root, "props")), None),
              [shown(t) for ts in children(root, "tags") for t in children(ts, "tag")])
        for key, root in documents.items() if root.tagName == "event"
    }
    rows = messages.nested_events(spark, folder).collect()
    assert {(r.msg_id, r.revision): tuple(r)[2:] for r in rows} == expected
    assert len(rows) == len(expected)


def path_values(root):
    values = {}

    def walk(node, path):
        values[path] = text(node, blank_runs=False)
        values.update((f"{path}/@{name}", value) for name, value in node.attributes.items())
        seen = Counter()
        for child in children(node):
            seen[child.tagName] += 1
            walk(child, f"{path}/{child.tagName}[{seen[child.tagName]}]")

    walk(root, f"/{root.tagName}[1]")
    return values


def test_revision_changes(spark, folder, documents):
    revisions = defaultdict(list)
    for msg_id, revision in sorted(documents):
        revisions[msg_id].append(revision)
    expected = set()
    for msg_id, numbers in revisions.items():
        for old, new in zip(numbers, numbers[1:]):
            a, b = path_values(documents[msg_id, old]), path_values(documents[msg_id, new])
            expected |= {(msg_id, new, old, p, a.get(p), b.get(p)) for p in a.keys() | b.keys() if a.get(p) != b.get(p)}
    rows = [tuple(r) for r in messages.diff_message_revisions(spark, folder).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_named_attribute_neighbours(spark, folder):
    lists = defaultdict(dict)
    for r in messages.explode_attributes(spark, folder).collect():
        lists[r.msg_id, r.revision, r.node_id][r.position] = r.name
    expected = set()
    for key, names in lists.items():
        hits = [p for p, name in names.items() if name.lower() == "type"]
        expected |= {(*key, p, max((h for h in hits if h < p), default=None), min((h for h in hits if h > p), default=None))
                     for p in names}
    assert {tuple(r) for r in messages.nearest_named_attributes(spark, folder).collect()} == expected


@pytest.fixture(scope="module")
def deliveries(folder):
    """(landed file row, top-level elements) per readable payload, in order."""
    found = []
    for row in pq.read_table(f"{folder}/landed_files.parquet").to_pylist():
        for _, payload in unpack(row["content"], row["path"].rsplit("/", 1)[-1]):
            roots = parse(payload) if payload else None
            if roots:
                found.append((row, roots))
    return found


def content_paths(root, is_dom):
    """Paths with content; ElementTree for deliveries, minidom for messages."""
    found = Counter()

    def walk(el, path):
        if is_dom:
            own, attrs, below = text(el), el.attributes.items(), [(c.tagName, c) for c in children(el)]
        else:
            own, attrs, below = (el.text or "") + "".join(c.tail or "" for c in el), el.attrib.items(), [(c.tag, c) for c in el]
        found[path] += bool(own.strip(SPACE))
        for name, value in attrs:
            found[f"{path}/@{name}"] += bool(value.strip(SPACE))
        for name, child in below:
            walk(child, f"{path}/{name}")

    walk(root, f"/{root.tagName if is_dom else root.tag}")
    return +found


def test_unmapped_content(spark, folder, documents, deliveries):
    mapped = {(r["spec_name"], "/" + "/".join(r["path"])) for r in pq.read_table(f"{folder}/record_specs.parquet").to_pylist()}
    per_document = [("events", content_paths(root, True)) for root in documents.values()]
    per_document += [("order_lines", sum((content_paths(r, False) for r in roots), Counter())) for _, roots in deliveries]
    expected = {}
    for spec, counts in per_document:
        for path, n in counts.items():
            if (spec, path) not in mapped:
                total, docs = expected.get((spec, path), (0, 0))
                expected[spec, path] = (total + n, docs + 1)
    rows = spec_audit.unmapped_content_report(spark, folder).collect()
    assert {(r.spec_name, r.path): (r.occurrences, r.documents) for r in rows} == expected


def test_cast_failures(spark, folder, documents, deliveries):
    prices = [next(("".join(p.itertext()) for p in line.findall("price")), None)
              for _, roots in deliveries for b in roots if b.tag == "batch" for o in b.findall("order") for line in o.findall("line")]
    amounts = [next((text(a) for a in children(root, "amount")), None) for root in documents.values() if root.tagName == "event"]
    rows = {(r.spec_name, r.column_name): r for r in spec_audit.cast_failure_report(spark, folder).collect()}
    assert len(rows) == len({(r["spec_name"], r["position"]) for r in pq.read_table(f"{folder}/record_specs.parquet").to_pylist()})
    for key, texts in ((("order_lines", "price"), prices), (("events", "amount"), amounts)):
        bad = Counter(t.strip(SPACE) for t in texts if t is not None and t.strip(SPACE) and cast(t, "dec") is None)
        top = min(bad, key=lambda t: (-bad[t], t)) if bad else None
        r = rows[key]
        assert (r.records, r.absent, r.blank, r.failed, r.top_failed) == (
            len(texts), texts.count(None), sum(t is not None and not t.strip(SPACE) for t in texts), sum(bad.values()), top)


def test_zip_entry_attributes(spark):
    """Against the fields of the central directory, read by their offsets."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        info = zipfile.ZipInfo("a.xml")
        info.external_attr, info.internal_attr, info.extra = 0o100644 << 16, 1, b"\x99\x99\x02\x00hi"
        z.writestr(info, "<a/>")
        z.mkdir("folder")
    data = buf.getvalue()
    files = spark.createDataFrame([("x.zip", data), ("y.xml", b"<a/>")], "path string, content binary")
    expected, at = [], data.index(b"PK\x01\x02")
    for i in range(2):
        made_by, needed = struct.unpack_from("<HH", data, at + 4)
        n, m, k, disk, internal, external = struct.unpack_from("<HHHHHI", data, at + 28)
        name, extra = data[at + 46:at + 46 + n].decode(), data[at + 46 + n:at + 46 + n + m]
        expected.append(("x.zip", i, name, made_by, needed, disk, internal, external, extra))
        at += 46 + n + m + k
    got = landing.A.zip_entry_attributes(files).orderBy("entry_index").collect()
    assert [tuple(r)[:-1] + (bytes(r.extra),) for r in got] == expected
    assert expected[0][-1] == b"\x99\x99\x02\x00hi"
