"""The latest-revision events over the real message feed, compared with an
independent brute force written here with ElementTree."""

import os
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree as ET

import pyarrow.parquet as pq
import pytest

from xmlyard.plans import messages as M

SPACE = " \t\r\n"


def strict_tree(text):
    """ElementTree over text with no DTD entity expansion: any reference
    other than the predefined ones and character references is an error."""
    if text.startswith("﻿"):
        text = text[1:]
    if re.search(r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)", re.sub(r"<!\[CDATA\[.*?\]\]>|<!--.*?-->", "", text, flags=re.S)):
        return None
    # ElementTree resolves namespace prefixes; plain XML 1.0 treats a prefix
    # as part of the name, so prefixed tags are renamed before parsing.
    text = re.sub(r"<(/?)([A-Za-z_][\w.-]*):", r"<\1\2__", text)
    try:
        p = ET.XMLParser(encoding="utf-8")
        p.feed(text.encode("utf-8"))
        return p.close()
    except ET.ParseError:
        return None


def typed(v, kind):
    if v is None:
        return None
    v = v.strip(SPACE)
    if kind == "int":
        return int(v) if re.fullmatch(r"[+-]?\d+", v) else None
    if kind == "dec":
        return Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"[+-]?\d+(\.\d+)?", v) else None
    if kind == "ts":
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", v):
            return "unexpected"
        return datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    return v


def own_text(el):
    return None if el is None else "".join(el.itertext())


def brute_events(folder):
    rows = pq.read_table(f"{folder}/xml_messages.parquet").to_pylist()
    best = {}
    for r in rows:
        key = (r["revision"], r["received_at"], r["xml"])
        if r["msg_id"] not in best or key > best[r["msg_id"]]:
            best[r["msg_id"]] = key
    out = {}
    for msg_id, (rev, _, xml) in best.items():
        root = strict_tree(xml)
        if root is None or root.tag != "event":
            continue
        device, amount, props = root.find("device"), root.find("amount"), root.find("props")
        out[msg_id] = (rev, typed(root.get("id"), "int"), root.get("type"), typed(root.get("user"), "int"),
                       typed(root.get("at"), "ts"), None if device is None else device.get("os"),
                       typed(own_text(amount), "dec"), None if amount is None else amount.get("currency"),
                       own_text(props))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_events_match_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables beside the scale folders")
    got = {r.msg_id: (r.revision, r.event_id, r.event_type, r.user_id,
                      r.event_time.astimezone(timezone.utc) if r.event_time else None, r.os, r.amount, r.currency,
                      r.props) for r in M.ingest_message_events(spark, folder).collect()}
    expected = brute_events(folder)
    assert set(got) == set(expected)
    assert got == expected


def test_quarantine_and_flatten_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(f"{folder}/xml_messages.parquet").to_pylist()
    variants = {(r["msg_id"], r["revision"], r["xml"]) for r in rows}
    bad = sorted((m, v) for m, v, x in variants if strict_tree(x) is None)
    got = sorted((r.msg_id, r.revision) for r in M.quarantine_bad_messages(spark, folder).collect())
    assert got == bad
    latest = {}
    for r in rows:
        key = (r["msg_id"], r["revision"])
        if key not in latest or (r["received_at"], r["xml"]) > latest[key]:
            latest[key] = (r["received_at"], r["xml"])
    expected = {}
    for (m, v), (_, xml) in latest.items():
        root = strict_tree(xml)
        if root is None or root.tag != "event":
            continue
        amount = root.find("amount")
        expected[(m, v)] = (typed(root.get("id"), "int"), root.get("type"), typed(root.get("user"), "int"),
                            typed(own_text(amount), "dec"), own_text(root.find("props")))
    got = {(r.msg_id, r.revision): (r.event_id, r.event_type, r.user_id, r.amount, r.props)
           for r in M.flatten_records(spark, folder).collect()}
    assert got == expected


def test_arrival_lag_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(f"{folder}/xml_messages.parquet").to_pylist()
    first = {}
    for r in rows:
        key = (r["msg_id"], r["revision"])
        if key not in first or r["received_at"] < first[key][0]:
            first[key] = (r["received_at"], r["source"])
    expected = {}
    for msg_id, (rev, _, _, _, event_time, *_rest) in brute_events(folder).items():
        if event_time is None:
            continue
        received, source = first[(msg_id, rev)]
        lag = (received - event_time).total_seconds()
        g = expected.setdefault((source, event_time.date()), [0, 0, None])
        g[0] += 1
        g[1] += lag > 86400
        g[2] = lag if g[2] is None else max(g[2], lag)
    expected = {k: (v[0], v[1], int(v[2] // 1)) for k, v in expected.items()}
    got = {(r.source, r.day): (r.messages, r.late, r.max_lag_s) for r in M.message_arrival_lag(spark, folder).collect()}
    assert got == expected


def test_quantiles_meet_their_rank_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    amounts = {}
    for row in brute_events(folder).values():
        amount, currency = row[6], row[7]
        if amount is not None:
            amounts.setdefault(currency.upper() if currency is not None else None, []).append(float(amount))
    got = {r.currency: r for r in M.approx_amount_quantiles(spark, folder).collect()}
    assert set(got) == set(amounts)
    for cur, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cur].n == n
        for q, est in ((0.25, got[cur].p25), (0.5, got[cur].p50), (0.75, got[cur].p75), (0.99, got[cur].p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            # some rank the estimate can take lies within 1% of n of q*n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (cur, q, est)


def test_top_element_names_are_exact_counts(spark, data_dir):
    from collections import Counter

    from xmlyard.operators import xmldoc

    folder = os.path.join(data_dir, "sf0.001")
    latest = {}
    for r in pq.read_table(f"{folder}/xml_messages.parquet").to_pylist():
        key = (r["msg_id"], r["revision"])
        if key not in latest or (r["received_at"], r["xml"]) > latest[key]:
            latest[key] = (r["received_at"], r["xml"])
    counts = Counter()
    for _, xml in latest.values():
        try:
            counts.update(n[6] for n in xmldoc.shred(xml) if n[5] == "element")
        except xmldoc.XmlReject:
            pass
    got = {r.name: r["count"] for r in M.approx_top_element_names(spark, folder).collect()}
    assert got == dict(counts.most_common(20))
