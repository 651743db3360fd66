"""Per-payload container rules: gzip, raw deflate streams and ZIP."""

import zipfile
import zlib

from archive_fixtures import alter_stored_member, empty_zip, encrypted_zip, gz, zip_bytes

from xmlyard.sources import containers as C

DOC = b"<batch id='1'><order key='7'/></batch>"


def test_crc_check_value():
    assert zlib.crc32(b"123456789") == 3421780262


def test_sniff_by_bytes_not_name():
    assert C.sniff(gz(DOC)) == "gzip"
    assert C.sniff(zip_bytes([("a.xml", DOC)])) == "zip"
    assert C.sniff(empty_zip()) == "zip"
    assert C.sniff(b"\x1f\x9d\x90abc") == "lzw"
    assert C.sniff(b"") == "plain"
    assert C.sniff(DOC) == "plain"


def test_gunzip_ok_and_concatenated_members():
    assert C.gunzip(gz(DOC)) == (DOC, "ok", None)
    half = len(DOC) // 2
    payload, status, _ = C.gunzip(gz(DOC[:half]) + gz(DOC[half:]))
    assert (payload, status) == (DOC, "ok")


def test_gunzip_trailing_garbage_keeps_payload():
    payload, status, _ = C.gunzip(gz(DOC) + b"junk after the member")
    assert (payload, status) == (DOC, "trailing_garbage")


def test_gunzip_bad_checksum_and_length():
    good = bytearray(gz(DOC))
    bad_crc = bytes(good[:-8]) + bytes([good[-8] ^ 1]) + bytes(good[-7:])
    bad_len = bytes(good[:-4]) + bytes([good[-4] ^ 1]) + bytes(good[-3:])
    assert C.gunzip(bad_crc)[:2] == (None, "bad_checksum")
    assert C.gunzip(bad_len)[:2] == (None, "bad_length")


def test_gunzip_truncated_and_empty():
    assert C.gunzip(gz(DOC)[:-12])[:2] == (None, "truncated")
    assert C.gunzip(gz(b"")) == (b"", "ok", None)


def test_gunzip_corrupt_deflate():
    data = bytearray(gz(DOC * 20))
    data[12] ^= 0xFF
    data[13] ^= 0xFF
    assert C.gunzip(bytes(data))[1] in ("corrupt", "bad_checksum", "bad_length", "truncated")


def test_gunzip_rejects_plain_bytes():
    assert C.gunzip(b"plain text named .gz")[1] == "bad_header"


def test_gzip_header_fields():
    data = gz(DOC, name=b"b0.xml", comment=b"caf\xe9", extra=b"XY\x02\x00ab", mtime=1774000000, text=True, os_byte=11)
    h = C.parse_gzip_header(data)
    assert (h.text, h.mtime, h.os, h.extra, h.name, h.comment) == (
        True, 1774000000, 11, b"XY\x02\x00ab", b"b0.xml", b"caf\xe9")
    assert C.gunzip(data)[0] == DOC


def test_inflate_stream_wrappers_and_dictionary():
    zdict = b"<event id= type= user="
    comp = zlib.compressobj(zdict=zdict)
    with_dict = comp.compress(DOC) + comp.flush()
    raw = zlib.compressobj(6, zlib.DEFLATED, -15)
    raw_bytes = raw.compress(DOC) + raw.flush()
    assert C.inflate_stream(zlib.compress(DOC), "zlib") == (DOC, "ok")
    assert C.inflate_stream(zlib.compress(DOC), None) == (DOC, "ok")
    assert C.inflate_stream(gz(DOC), "auto") == (DOC, "ok")
    assert C.inflate_stream(raw_bytes, "raw") == (DOC, "ok")
    assert C.inflate_stream(with_dict, "zlib", zdict) == (DOC, "ok")
    assert C.inflate_stream(with_dict, "zlib", None) == (None, "corrupt")
    assert C.inflate_stream(DOC, "zlib") == (None, "bad_header")
    assert C.inflate_stream(zlib.compress(DOC)[:-6], "zlib") == (None, "truncated")
    bad = bytearray(zlib.compress(DOC))
    bad[-1] ^= 1
    assert C.inflate_stream(bytes(bad), "zlib") == (None, "bad_checksum")
    assert C.inflate_stream(zlib.compress(b""), "zlib") == (b"", "ok")


def test_zip_member_altered_after_packing():
    data = zip_bytes([("a.xml", b"<a>1</a>"), ("b.xml", b"<b>2</b>"), ("c.xml", b"<c>3</c>")],
                     method=zipfile.ZIP_STORED)
    data = alter_stored_member(data, "b.xml")
    zf = C.open_zip(data)
    statuses = [C.read_member(zf, i)[1] for i in zf.infolist()]
    assert statuses == ["ok", "bad_checksum", "ok"]


def test_encrypted_members_right_wrong_missing_password():
    data = encrypted_zip([("p.xml", DOC)], b"s3cret")
    zf = C.open_zip(data)
    info = zf.infolist()[0]
    assert C.read_member(zf, info, b"s3cret")[:2] == (DOC, "ok")
    assert C.read_member(zf, info, b"s3cret ")[:2] == (None, "bad_password")
    assert C.read_member(zf, info, None)[:2] == (None, "bad_password")


def test_unpack_nested_lineage_limits_and_empty():
    inner = zip_bytes([("b0.xml.gz", gz(DOC))])
    outer = zip_bytes([("INNER.ZIP", inner), ("note.txt", b"hello")], dirs=("d/",))
    rows = list(C.unpack_nested(outer, "p0.zip"))
    assert [(r[0], r[1], r[4]) for r in rows] == [
        (["INNER.ZIP", "b0.xml.gz", "b0.xml"], [1, 0, 0], "ok"),
        (["note.txt"], [2], "ok"),
    ]
    assert rows[0][3] == DOC
    deep = list(C.unpack_nested(outer, "p0.zip", max_depth=2))
    assert deep[0][4] == "limit_exceeded" and deep[0][3] is None
    big = list(C.unpack_nested(gz(b"x" * 5000), "big.gz", max_bytes=1000))
    assert big[0][4] == "limit_exceeded"
    assert list(C.unpack_nested(empty_zip(), "e.zip")) == []
    assert list(C.unpack_nested(b"", "zero.xml")) == [([], [], 0, b"", "ok", None)]
    assert list(C.unpack_nested(b"\x1f\x9d\x90xx", "a.Z"))[0][4] == "unsupported"


def test_gunzip_keep_partial():
    data = gz(DOC * 50)[:-40]
    payload, status, _ = C.gunzip(data, keep_partial=True)
    assert status == "truncated" and payload and (DOC * 50).startswith(payload)


def test_inflate_stream_empty_input():
    assert C.inflate_stream(b"", "zlib") == (None, "truncated")
    assert C.inflate_stream(b"", "raw") == (None, "truncated")
    assert C.inflate_stream(b"", "gzip") == (None, "truncated")
    assert C.inflate_stream(b"", "auto") == (None, "bad_header")


def test_gunzip_checks_without_keeping_output():
    big = gz(b"x" * (3 << 20))
    assert C.gunzip(big, keep_output=False) == (None, "ok", None)
    assert C.gunzip(big + b"junk", keep_output=False)[1] == "trailing_garbage"
    assert C.gunzip(big[:-8] + b"\x00" * 8, keep_output=False)[1] == "bad_checksum"
    assert C.gunzip(big, max_bytes=1 << 20, keep_output=False)[1] == "limit_exceeded"


def test_member_checksum_streams_and_ignores_stored_checks():
    body = DOC * 5000
    data = zip_bytes([("a.xml", body), ("b.xml", DOC)])
    zf = C.open_zip(data)
    a, b = zf.infolist()
    assert C.member_checksum(data, a) == (zlib.crc32(body), len(body))
    stored = zip_bytes([("s.xml", DOC)], method=zipfile.ZIP_STORED)
    altered = alter_stored_member(stored, "s.xml")
    info = C.open_zip(altered).infolist()[0]
    assert C.member_checksum(altered, info)[0] != info.CRC
    cut = data[: a.header_offset + 40]
    assert C.member_checksum(cut, a) is None


def test_gunzip_chunks_cover_all_members():
    text = b"".join(b"line %d\r\n" % i for i in range(50000))
    data = gz(text[:100000]) + gz(text[100000:]) + b"junk"
    assert b"".join(C.gunzip_chunks(data)) == text
