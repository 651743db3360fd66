"""Entity decoding and printing over the real message feed, compared with
brute-force Python versions of the same rules."""

import os

import pyarrow.parquet as pq
from test_messages import brute_decode

from xmlyard.operators import xmldoc
from xmlyard.plans import messages as M


def test_decode_entities_on_the_feed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = sorted((r.msg_id, r.revision, r.received_at, r.decoded) for r in M.decode_entities(spark, folder).collect())
    rows = pq.read_table(f"{folder}/xml_messages.parquet").to_pylist()
    expected = sorted((r["msg_id"], r["revision"], r["received_at"], brute_decode(r["xml"])) for r in rows)
    assert [g[3] for g in got] == [e[3] for e in expected]


def escape(v, quote=None):
    v = v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return v.replace(quote, "&quot;" if quote == '"' else "&apos;") if quote else v


def attr_text(attrs):
    out = ""
    for name, value in attrs:
        q = "'" if '"' in value else '"'
        out += f" {name}={q}{escape(value, q)}{q}"
    return out


def print_doc(nodes):
    kids = {}
    for n in nodes:
        kids.setdefault(n[1], []).append(n)
    out = []

    def emit(n):
        _, _, _, _, depth, kind, name, value, attrs = n
        pad = "\t" * max(depth - 1, 0)
        children = kids.get(n[0], [])
        if kind == "element":
            if not children:
                out.append(f"{pad}<{name}{attr_text(attrs)}/>\n")
            elif len(children) == 1 and children[0][5] == "data":
                out.append(f"{pad}<{name}{attr_text(attrs)}>{escape(children[0][7])}</{name}>\n")
            else:
                out.append(f"{pad}<{name}{attr_text(attrs)}>\n")
                for c in children:
                    emit(c)
                out.append(f"{pad}</{name}>\n")
        elif kind == "data":
            out.append(f"{pad}{escape(value)}\n")
        elif kind == "cdata":
            out.append(f"{pad}<![CDATA[{value}]]>\n")
        elif kind == "comment":
            out.append(f"{pad}<!--{value}-->\n")
        elif kind == "pi":
            out.append(f"{pad}<?{name} {value}?>\n")
        elif kind == "declaration":
            out.append(f"{pad}<?xml{attr_text(attrs)}?>\n")
        elif kind == "doctype":
            out.append(f"{pad}<!DOCTYPE {value}>\n")

    for c in kids.get(0, []):
        emit(c)
    return "".join(out) + "\n"


def test_printing_the_feed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.msg_id, r.revision): r.xml for r in M.serialize_message_nodes(spark, folder).collect()}
    best = {}
    for r in pq.read_table(f"{folder}/xml_messages.parquet").to_pylist():
        key = (r["msg_id"], r["revision"])
        if key not in best or (r["received_at"], r["xml"]) > best[key]:
            best[key] = (r["received_at"], r["xml"])
    expected = {}
    for key, (_, xml) in best.items():
        try:
            expected[key] = print_doc(xmldoc.shred(xml))
        except xmldoc.XmlReject:
            continue
    assert got == expected
