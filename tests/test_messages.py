"""Message-feed jobs: latest-revision ingest and merge, quarantine,
flattening, reports, printing, edits and text functions."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from message_data import write_tables
from pyspark.sql import functions as F
from xmlyard.operators import edits, nodes as N, xmldoc
from xmlyard.operators.serialize import serialize_nodes
from xmlyard.plans import messages as M
from xmlyard.session import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("messages"))
    write_tables(spark, path)
    return path


def test_ingest_latest_revision(spark, folder):
    got = {r.msg_id: r for r in M.ingest_message_events(spark, folder).collect()}
    assert set(got) == {1, 2, 6}
    one = got[1]
    assert (one.revision, one.event_id, one.event_type, one.user_id, one.os, one.amount, one.currency, one.props) == (
        2, 1, " Purchase ", 42, "ios", Decimal("13.75"), "eur", '{"k": "a&b"}')
    assert one.event_time.astimezone(UTC) == dt.datetime(2026, 3, 1, 9, 59, tzinfo=UTC)
    two = got[2]
    assert (two.amount, two.currency, two.props) == (None, None, "")
    assert two.event_time.astimezone(UTC) == dt.datetime(2026, 3, 1, 12, 30, tzinfo=UTC)


def test_merge_is_idempotent_and_keeps_higher_revision(spark, folder, scratch):
    msgs = read_table(spark, folder, "xml_messages")
    specs = read_table(spark, folder, "record_specs")
    target = f"{scratch}/events"
    first = sorted(M.ingest_events(spark, msgs, specs, target).collect())
    again = sorted(M.ingest_events(spark, msgs, specs, target).collect())
    assert first == again
    older = msgs.filter((F.col("msg_id") == 1) & (F.col("revision") == 1))
    after = {r.msg_id: r.revision for r in M.ingest_events(spark, older, specs, target).collect()}
    assert after[1] == 2
    quarantined = {r.msg_id for r in M.read_quarantine(spark, target).collect()}
    assert quarantined == {3, 4, 5, 7, 8}


def test_quarantine_bad_messages(spark, folder):
    got = {(r.msg_id, r.revision): r for r in M.quarantine_bad_messages(spark, folder).collect()}
    assert set(got) == {(3, 1), (4, 2), (5, 1), (7, 1), (8, 1)}
    assert all(r.status == "malformed_xml" and r.error for r in got.values())
    assert got[(3, 1)].line == 1 and got[(3, 1)].column > 1


def test_flatten_records_all_revisions(spark, folder):
    got = {(r.msg_id, r.revision): r for r in M.flatten_records(spark, folder).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (4, 1), (6, 1)}
    assert got[(1, 1)].amount is None and got[(1, 2)].amount == Decimal("13.75")
    four = got[(4, 1)]
    assert (four.amount, four.currency, four.user_id) == (None, "usd", 7)
    assert four.event_time.astimezone(UTC) == dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)


def test_reports(spark, folder):
    lag = {(r.source, str(r.day)): (r.messages, r.late, r.max_lag_s) for r in M.message_arrival_lag(spark, folder).collect()}
    # first arrivals: msg 1 rev 2 at 10:30 (event 09:59), msg 2 at 10:02 (event 12:30), msg 6 on 03-03 at 12:00
    assert lag == {("east-relay", "2026-03-01"): (1, 0, 1860), ("south-gate", "2026-03-01"): (1, 0, -8880),
                   ("north-hub", "2026-03-03"): (1, 0, 43200)}
    users = {(r.source, str(r.day)): r.users for r in M.approx_distinct_users_by_source(spark, folder).collect()}
    # every well-formed revision counts under each source that delivered it
    assert users == {("north-hub", "2026-03-01"): 1, ("east-relay", "2026-03-01"): 1,
                     ("south-gate", "2026-03-01"): 1, ("north-hub", "2026-03-02"): 1,
                     ("north-hub", "2026-03-03"): 1}
    q = {r.currency: r for r in M.approx_amount_quantiles(spark, folder).collect()}
    assert set(q) == {"EUR"} and q["EUR"].n == 1 and q["EUR"].p50 == 13.75
    top = {r.name: r["count"] for r in M.approx_top_element_names(spark, folder).collect()}
    assert top["event"] == 5 and top["tag"] == 4


def shred(spark, text, key=1):
    docs = spark.createDataFrame([(key, 1, text)], "msg_id bigint, revision int, xml string")
    return N.shred_documents(docs)


def test_print_layout(spark):
    got = serialize_nodes(shred(spark, "<r><a>1</a><b></b></r>")).first().xml
    assert got == "<r>\n\t<a>1</a>\n\t<b/>\n</r>\n\n"
    text = ('<?xml version="1.0"?><!DOCTYPE r><r k=\'say "hi"\' j="a&amp;b"><!--c--><?p d?>t&lt;'
            '<![CDATA[x]]><e>1</e></r>')
    got = serialize_nodes(shred(spark, text)).first().xml
    assert got == ('<?xml version="1.0"?>\n<!DOCTYPE r>\n<r k=\'say "hi"\' j="a&amp;b">\n\t<!--c-->\n\t<?p d?>\n'
                   '\tt&lt;\n\t<![CDATA[x]]>\n\t<e>1</e>\n</r>\n\n')


def test_unindented_print_shreds_back_to_same_nodes(spark):
    text = '<r a="1"><x>1</x><y><z q="&quot;"/>t</y><!--c--></r>'
    first = shred(spark, text)
    printed = serialize_nodes(first).first().xml
    again = shred(spark, printed)
    cols = ["node_id", "parent_id", "depth", "kind", "name", "attrs"]
    strip = lambda df: sorted((r[0], r[1], r[2], r[3], r[4], tuple(map(tuple, r[5]))) for r in df.select(*cols).collect())
    assert strip(first) == strip(again)


def test_redact_and_reserialize(spark, folder):
    got = {(r.msg_id, r.revision): r.xml for r in M.redact_and_reserialize(spark, folder).collect()}
    doc = got[(1, 2)]
    assert "<note/>" in doc and "audit" not in doc and "bold" not in doc and "<tag>x</tag>" in doc


def test_update_and_remove_nodes(spark, folder):
    upd = M.update_nodes(spark, folder).collect()
    assert {r.name for r in upd if r.kind == "element"} >= {"client", "event"}
    assert "device" not in {r.name for r in upd}
    kept = M.remove_nodes(spark, folder).collect()
    names = {r.name for r in kept}
    assert not names & {"tags", "note", "tag", "b"} and "comment" not in {r.kind for r in kept}
    all_nodes = M.shred_nodes(spark, folder).collect()
    doomed = [r for r in all_nodes if r.kind == "comment" or (r.kind == "element" and r.name in ("tags", "note"))]
    expected = sorted(
        (r.msg_id, r.revision, r.node_id) for r in all_nodes
        if not any((d.msg_id, d.revision) == (r.msg_id, r.revision) and d.open_seq <= r.open_seq < d.close_seq
                   for d in doomed))
    assert sorted((r.msg_id, r.revision, r.node_id) for r in kept) == expected


def test_insert_nodes_numbers_like_a_fresh_shred(spark):
    text = "<event><device/><props>a</props><tags><props/></tags></event>"
    nodes = shred(spark, text)
    hit = (F.col("kind") == "element") & (F.col("name") == "props")
    out = edits.insert_nodes(nodes, hit, "<checked>yes</checked>", "before")
    expected = xmldoc.shred("<event><device/><checked>yes</checked><props>a</props><tags><checked>yes</checked>"
                            "<props/></tags></event>")
    got = {r.node_id: r for r in out.collect()}
    old_ids = {r.node_id: r for r in nodes.collect()}
    # old ids stay; new ids are above the old maximum in preorder
    assert set(old_ids) <= set(got) and sorted(set(got) - set(old_ids)) == [7, 8, 9, 10]
    by_open = sorted(got.values(), key=lambda r: r.open_seq)
    assert [(r.open_seq, r.close_seq, r.depth, r.kind, r.name, r.value) for r in by_open] == [
        (n[2], n[3], n[4], n[5], n[6], n[7]) for n in expected]
    parent_open = {r.node_id: r.open_seq for r in got.values()}
    exp_parent_open = {n[0]: n[2] for n in expected}
    assert [parent_open.get(r.parent_id) for r in by_open] == [exp_parent_open.get(n[1]) for n in expected]


def test_attribute_edits(spark, folder):
    upd = {(r.msg_id, r.revision, r.node_id): [tuple(a) for a in r.attrs] for r in M.update_attributes(spark, folder).collect()}
    assert [("ccy", "EUR")] in upd.values()
    ins = M.insert_attributes(spark, folder).collect()
    is_root = lambda r: "type" in [a.name for a in r.attrs]
    roots = {(r.msg_id, r.revision): [a.name for a in r.attrs] for r in ins if is_root(r)}
    assert roots[(1, 2)] == ["id", "rev", "type", "user", "source", "at"]
    assert roots[(2, 1)] == ["id", "type", "source", "at", "user"]
    src = {(r.msg_id, r.revision): [a.value for a in r.attrs if a.name == "source"] for r in ins if is_root(r)}
    assert src[(1, 2)] == ["east-relay"] and src[(6, 1)] == ["north-hub"]
    rem = M.remove_attributes(spark, folder).collect()
    assert all("user" not in [a.name for a in r.attrs] for r in rem if is_root(r))
    assert all(not r.attrs for r in rem if r.node_id == 2 and r.msg_id == 2)


def brute_decode(s):
    named = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
    def one(m):
        body = m.group(1)
        if body in named:
            return named[body]
        try:
            cp = int(body[2:], 16) if body.startswith("#x") else int(body[1:]) if body.startswith("#") else None
        except ValueError:
            return m.group(0)
        if cp is not None and 0 < cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF:
            return chr(cp)
        return m.group(0)
    return re.sub(r"&(#x[0-9a-fA-F]+|#[0-9]+|\w+);", one, s)


def test_repair_xml(spark, folder):
    got = {(r.msg_id, r.revision): r for r in M.repair_xml(spark, folder).collect()}
    assert got[(5, 1)].repaired == '<event id="5" type="view">fish &amp; chips</event>' and got[(5, 1)].parsable
    assert got[(8, 1)].repaired == "<wrapped><a>1</a><a>2</a></wrapped>" and got[(8, 1)].parsable
    assert not got[(3, 1)].parsable
