"""Builders for small archives used as test input.

Everything here is made up for the tests: gzip files with chosen header
fields and damage, ZIP files with chosen members, and ZIP members encrypted
with the traditional PKWARE cipher (Python's ``zipfile`` can read but not
write them, so a writer following the published ZIP format is included).
"""

from __future__ import annotations

import gzip
import io
import struct
import zipfile
import zlib


def gz(data: bytes, name: bytes | None = None, comment: bytes | None = None,
       extra: bytes | None = None, mtime: int = 0, text: bool = False, os_byte: int = 3) -> bytes:
    flags = (0x01 if text else 0) | (0x04 if extra else 0) | (0x08 if name else 0) | (0x10 if comment else 0)
    head = b"\x1f\x8b\x08" + bytes([flags]) + struct.pack("<I", mtime) + b"\x00" + bytes([os_byte])
    if extra:
        head += struct.pack("<H", len(extra)) + extra
    if name:
        head += name + b"\x00"
    if comment:
        head += comment + b"\x00"
    c = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = c.compress(data) + c.flush()
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def zip_bytes(members: list[tuple[str, bytes]], comment: bytes = b"",
              method: int = zipfile.ZIP_DEFLATED, dirs: tuple[str, ...] = ()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=method) as zf:
        for d in dirs:
            zf.writestr(zipfile.ZipInfo(d, date_time=(2026, 3, 1, 12, 0, 0)), b"")
        for name, data in members:
            zf.writestr(zipfile.ZipInfo(name, date_time=(2026, 3, 1, 12, 0, 0)), data,
                        compress_type=method)
        zf.comment = comment
    return buf.getvalue()


def empty_zip() -> bytes:
    return b"PK\x05\x06" + b"\x00" * 18


def alter_stored_member(data: bytes, name: str) -> bytes:
    """Flip one byte of a stored member's data, leaving its catalog CRC."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    info = zf.getinfo(name)
    off = info.header_offset
    nl, el = struct.unpack_from("<HH", data, off + 26)
    pos = off + 30 + nl + el
    return data[:pos] + bytes([data[pos] ^ 0x20]) + data[pos + 1:]


class _Keys:
    def __init__(self, password: bytes):
        self.k = [0x12345678, 0x23456789, 0x34567890]
        for c in password:
            self.update(c)

    @staticmethod
    def _crc(c: int, b: int) -> int:
        return zlib.crc32(bytes([b]), c ^ 0xFFFFFFFF) ^ 0xFFFFFFFF

    def update(self, c: int) -> None:
        k0, k1, k2 = self.k
        k0 = self._crc(k0, c)
        k1 = ((k1 + (k0 & 0xFF)) * 134775813 + 1) & 0xFFFFFFFF
        k2 = self._crc(k2, (k1 >> 24) & 0xFF)
        self.k = [k0, k1, k2]

    def stream_byte(self) -> int:
        t = (self.k[2] | 2) & 0xFFFF
        return ((t * (t ^ 1)) >> 8) & 0xFF

    def encrypt(self, data: bytes) -> bytes:
        out = bytearray()
        for b in data:
            out.append(b ^ self.stream_byte())
            self.update(b)
        return bytes(out)


def encrypted_zip(members: list[tuple[str, bytes]], password: bytes) -> bytes:
    """A ZIP whose members are deflated and encrypted (flag bit 0)."""
    out = bytearray()
    central = bytearray()
    for name, data in members:
        crc = zlib.crc32(data)
        c = zlib.compressobj(6, zlib.DEFLATED, -15)
        comp = c.compress(data) + c.flush()
        header = bytes(11) + bytes([(crc >> 24) & 0xFF])
        enc = _Keys(password).encrypt(header + comp)
        fname = name.encode()
        offset = len(out)
        local = struct.pack("<4sHHHHHIIIHH", b"PK\x03\x04", 20, 1, 8, 0, 0x5A21, crc, len(enc), len(data), len(fname), 0)
        out += local + fname + enc
        central += struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\x01\x02", 20, 20, 1, 8, 0, 0x5A21, crc, len(enc),
                               len(data), len(fname), 0, 0, 0, 0, 0, offset) + fname
    cd_offset = len(out)
    out += central
    out += struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, len(members), len(members), len(central), cd_offset, 0)
    return bytes(out)


def gzip_std(data: bytes) -> bytes:
    return gzip.compress(data, mtime=0)
