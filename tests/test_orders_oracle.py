"""The order conversion over the real landing tables, compared row for row
with an independent brute-force conversion written here with ``zipfile``,
``zlib`` and ElementTree."""

import io
import os
import re
import zipfile
import zlib
from collections import Counter
from datetime import date, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pyarrow.parquet as pq
import pytest

SPACE = " \t\r\n"
AMP = re.compile(r"(<!\[CDATA\[.*?\]\]>|<!--.*?-->)|&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)", re.S)
PROLOG = re.compile(r"\A(?:\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE(?:[^\[>]|\[[^\]]*\])*>)*", re.S)
ENC = re.compile(rb"\A(?:\xef\xbb\xbf)?<\?xml\s[^>]*?encoding\s*=\s*[\"']([A-Za-z][A-Za-z0-9._\-]*)[\"']")


def gunzip(data):
    out, rest = b"", data
    while True:
        d = zlib.decompressobj(31)
        try:
            out += d.decompress(rest) + d.flush()
        except zlib.error:
            return None
        if not d.eof:
            return None
        rest = d.unused_data
        if not rest or rest[:2] != b"\x1f\x8b":
            return out


def unpack(data, name, depth=0):
    """(member_path, payload or None) per final payload."""
    if data[:4] in (b"PK\x03\x04", b"PK\x05\x06") or data[:2] in (b"\x1f\x8b",):
        if depth >= 4:
            yield [], None
            return
    if data[:4] in (b"PK\x03\x04", b"PK\x05\x06"):
        zf = zipfile.ZipFile(io.BytesIO(data))
        for info in zf.infolist():
            if info.filename.endswith("/"):
                continue
            try:
                content = zf.read(info)
            except Exception:
                yield [info.filename], None
                continue
            for mp, c in unpack(content, info.filename, depth + 1):
                yield [info.filename] + mp, c
    elif data[:2] == b"\x1f\x8b":
        inner_name = name[:-3] if name.endswith(".gz") else name
        content = gunzip(data)
        if content is None:
            yield [inner_name], None
            return
        for mp, c in unpack(content, inner_name, depth + 1):
            yield [inner_name] + mp, c
    elif data[:2] == b"\x1f\x9d":
        yield [], None
    else:
        yield [], data


def parse(payload):
    m = ENC.match(payload[:512])
    try:
        text = payload.decode(m.group(1).decode() if m else "utf-8")
    except (UnicodeDecodeError, LookupError):
        return None
    text = text.lstrip("﻿") if text.startswith("﻿") else text
    text = AMP.sub(lambda mm: mm.group(1) or "&amp;", text)

    def tree(t):
        p = ET.XMLParser(encoding="utf-8")
        p.feed(t.encode("utf-8"))
        return p.close()

    try:
        return [tree(text)]
    except ET.ParseError:
        end = PROLOG.match(text).end()
        try:
            roots = list(tree(text[:end] + "<w>" + text[end:] + "</w>"))
        except ET.ParseError:
            return None
        # wrapping is for several top-level elements only
        return roots if len(roots) >= 2 else None


def first_text(el, name):
    child = el.find(name)
    return None if child is None else "".join(child.itertext())


def cast(v, kind):
    if v is None:
        return None
    v = v.strip(SPACE)
    if kind == "int":
        return int(v) if re.fullmatch(r"[+-]?\d+", v) else None
    if kind == "dec":
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v):
            return None
        try:
            return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
    if kind == "date":
        try:
            return date.fromisoformat(v) if re.fullmatch(r"\d{4}-\d\d-\d\d", v) else None
        except ValueError:
            return None
    return v


def brute_lines(folder):
    table = pq.read_table(f"{folder}/landed_files.parquet", columns=["path", "content"]).to_pylist()
    out = Counter()
    for row in table:
        for mpath, payload in unpack(row["content"], row["path"].rsplit("/", 1)[-1]):
            if not payload:
                continue
            roots = parse(payload)
            for batch in roots or []:
                if batch.tag != "batch":
                    continue
                for order in batch.findall("order"):
                    for line in order.findall("line"):
                        out[(row["path"], tuple(mpath), cast(batch.get("id"), "int"), batch.get("feed"),
                             cast(order.get("key"), "int"), order.get("status"),
                             cast(first_text(order, "customer"), "int"), cast(first_text(order, "placed"), "date"),
                             cast(line.get("no"), "int"), line.get("flag"), cast(first_text(line, "sku"), "int"),
                             cast(first_text(line, "qty"), "dec"), cast(first_text(line, "price"), "dec"))] += 1
    return out


def brute_distinct(folder):
    """Brute-force lines made distinct on (order_key, line_no, sku, qty,
    price); identical lines keep their greatest non-null feed, date and
    customer."""
    best = {}
    for row, n in brute_lines(folder).items():
        _, _, _, feed, key, _, customer, placed, line_no, _, sku, qty, price = row
        k = (key, line_no, sku, qty, price)
        old = best.get(k, (None, None, None))
        best[k] = tuple(max((a for a in (o, v) if a is not None), default=None)
                        for o, v in zip(old, (feed, placed, customer)))
    return best


def test_unpacked_members_checksums_and_duplicates_match_brute_force(spark, data_dir):
    from xmlyard.plans import landing

    folder = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(f"{folder}/landed_files.parquet", columns=["path", "content"]).to_pylist()
    expected = Counter()
    for row in table:
        for mpath, payload in unpack(row["content"], row["path"].rsplit("/", 1)[-1]):
            expected[(row["path"], tuple(mpath), payload)] += 1
    members = landing.land_archive_members(spark, folder).collect()
    got = Counter((r.path, tuple(r.member_path), None if r.content is None else bytes(r.content)) for r in members)
    assert got == expected
    manifest = Counter((r.path, r.crc32, r.length) for r in landing.checksum_manifest(spark, folder).collect())
    assert manifest == Counter((p, zlib.crc32(c), len(c)) for (p, _, c), n in expected.items() if c is not None
                               for _ in range(n))
    groups = {}
    for (p, mp, c), n in expected.items():
        if c:
            groups.setdefault(c, []).extend(["!".join([p, *mp])] * n)
    dup = sorted((len(c), len(locs), tuple(sorted(locs))) for c, locs in groups.items() if len(locs) >= 2)
    got_dup = sorted((r.length, r.copies, tuple(r.locations)) for r in landing.duplicate_payloads(spark, folder).collect())
    assert got_dup == dup
