"""A small landing area made up for the tests: every packaging and every
kind of damage the jobs must report, written as Parquet tables."""

from __future__ import annotations

import datetime as dt
import zipfile

from archive_fixtures import alter_stored_member, empty_zip, encrypted_zip, gz, zip_bytes

ORDER_SPEC_ROWS = [
    # Column spec for order lines, as the record_specs table states it.
    ("order_lines", ["batch", "order", "line"], 1, "batch_id", ["batch", "@id"], "bigint"),
    ("order_lines", ["batch", "order", "line"], 2, "feed", ["batch", "@feed"], "string"),
    ("order_lines", ["batch", "order", "line"], 3, "order_key", ["batch", "order", "@key"], "bigint"),
    ("order_lines", ["batch", "order", "line"], 4, "status", ["batch", "order", "@status"], "string"),
    ("order_lines", ["batch", "order", "line"], 5, "customer", ["batch", "order", "customer"], "bigint"),
    ("order_lines", ["batch", "order", "line"], 6, "placed", ["batch", "order", "placed"], "date"),
    ("order_lines", ["batch", "order", "line"], 7, "line_no", ["batch", "order", "line", "@no"], "int"),
    ("order_lines", ["batch", "order", "line"], 8, "flag", ["batch", "order", "line", "@flag"], "string"),
    ("order_lines", ["batch", "order", "line"], 9, "sku", ["batch", "order", "line", "sku"], "bigint"),
    ("order_lines", ["batch", "order", "line"], 10, "qty", ["batch", "order", "line", "qty"], "decimal(18,2)"),
    ("order_lines", ["batch", "order", "line"], 11, "price", ["batch", "order", "line", "price"], "decimal(18,2)"),
]


def batch(bid: int, keys: list[int], feed: str = "east") -> bytes:
    orders = []
    for k in keys:
        lines = "".join(
            f'<line no="{n}" flag="A"><sku>{k * 10 + n}</sku><qty>00{n}</qty><price> {k}.{n}5 </price></line>'
            for n in (1, 2)
        )
        orders.append(f'<order key="{k}" status=" o"><customer>{k % 3}</customer><placed>2026-03-0{k % 9 + 1}</placed>{lines}</order>')
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n<batch id="{bid}" feed="{feed}">' + "".join(orders) + "</batch>").encode()


B1 = batch(1, [1, 2])
B2 = batch(2, [3])
B3 = batch(3, [4, 5])
GBK = '<?xml version="1.0" encoding="GBK"?><batch id="6" feed="east"><order key="60"><customer>中文</customer><line no="1"/></order></batch>'.encode("gbk")
BAD_UTF8 = b'<batch id="7"><order key="70"><line no="1"><sku>\xff\xfe</sku></line></order></batch>'
LOOSE = b'\xef\xbb\xbf<batch id="8" feed="east"><order key="80"><placed>Q&A</placed><line no="1"><price>1.5</price></line></order></batch><batch id="9"><order key="90"><line no="1"/></order></batch>'
TWO_ROOTS = batch(14, [140]) + batch(15, [150]).split(b"?>", 1)[1]
MISMATCH = b'<batch id="10"><order key="100"><line no="1"></order></batch>'
STORED = zip_bytes([("a.xml", batch(11, [110])), ("b.xml", batch(12, [120])), ("c.xml", batch(13, [130]))],
                   method=zipfile.ZIP_STORED)


def landed_rows() -> list[tuple]:
    t = dt.datetime(2026, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)
    files = {
        "inbox/east/2026/03/01/plain.xml": B1,
        "inbox/east/2026/03/01/named_xml_but_gzip.xml": gz(B2, name=b"b2.xml"),
        "inbox/east/2026/03/01/plain_named.gz": B3,
        "inbox/east/2026/03/01/p0.zip": zip_bytes([("part0.xml", B1), ("readme.txt", b"hello")], comment=b"batch zip", dirs=("d/",)),
        "inbox/west/2026/03/02/nested.zip": zip_bytes([("INNER.ZIP", zip_bytes([("b3.xml.gz", gz(B3))])), ("Part0.XML", B2)]),
        "inbox/west/2026/03/02/empty.zip": empty_zip(),
        "inbox/west/2026/03/02/zero.xml": b"",
        "inbox/west/2026/03/02/old.Z": b"\x1f\x9d\x90<batch/>",
        "inbox/west/2026/03/02/junk.xml.gz": gz(B2) + b"\x00\x00junk",
        "inbox/west/2026/03/03/badcrc.xml.gz": gz(B1)[:-8] + b"\x00\x00\x00\x00" + gz(B1)[-4:],
        "inbox/west/2026/03/03/cut.xml.gz": gz(B1)[:-12],
        "inbox/west/2026/03/03/altered.zip": alter_stored_member(STORED, "b.xml"),
        "inbox/west/2026/03/03/locked.zip": encrypted_zip([("part0.xml", B1), ("part1.xml", B2)], b"pw1"),
        "inbox/west/2026/03/03/locked_wrong.zip": encrypted_zip([("part0.xml", B1)], b"pw2"),
        "inbox/west/2026/03/03/gbk.xml": GBK,
        "inbox/west/2026/03/03/bad_utf8.xml": BAD_UTF8,
        "inbox/west/2026/03/03/_loose.xml": LOOSE,
        "inbox/west/2026/03/03/mismatch.xml": MISMATCH,
        "inbox/west/2026/03/03/two_roots.xml": TWO_ROOTS,
        "inbox/east/2026/03/04/resend.xml": B1,
        "logs/east/2026/03/04/relay.log.gz": gz(b"line one\r\nline two\n") + gz(b"last line no newline"),
    }
    rows = []
    for i, (path, data) in enumerate(sorted(files.items())):
        feed = path.split("/")[1]
        rows.append((path, t + dt.timedelta(hours=i), len(data), feed, data))
    return rows


PASSWORDS = [
    ("inbox/west/2026/03/03/locked.zip", "pw1"),
    ("inbox/west/2026/03/03/locked_wrong.zip", "pw2 "),
    ("inbox/gone/never_landed.zip", "x"),
]


def write_tables(spark, folder: str) -> None:
    spark.createDataFrame(
        landed_rows(),
        "path string, modification_time timestamp, length bigint, feed string, content binary",
    ).write.parquet(f"{folder}/landed_files.parquet")
    spark.createDataFrame(PASSWORDS, "path string, password string").write.parquet(
        f"{folder}/archive_passwords.parquet")
    spark.createDataFrame(
        ORDER_SPEC_ROWS,
        "spec_name string, record_path array<string>, position int, column_name string, path array<string>, data_type string",
    ).write.parquet(f"{folder}/record_specs.parquet")
