"""Just enough of the ZIP format to join independently deflated fragments into one archive.

Each fragment of a member is raw deflate data from its own compressor,
flushed to a byte boundary without a final block, so fragments written by
different tasks can be laid end to end and closed with one empty final block.
The member's CRC-32 is combined from the fragments' CRCs and lengths, so the
uncompressed data never has to pass through one place.
"""

from __future__ import annotations

import struct
import zlib

# An empty final deflate block with fixed Huffman codes: closes a stream of fragments.
FINAL_BLOCK = b"\x03\x00"

_CRC_POLY = 0xEDB88320  # CRC-32 polynomial (reversed), as used by ZIP and zlib
# Field value that tells readers to look in the ZIP64 records instead.
_ZIP64_MARKER = 0xFFFFFFFF
# Sizes and offsets from this value on need ZIP64 records.
ZIP64_LIMIT = 0xFFFFFFFF
_DOS_EPOCH = (0, (1 << 5) | 1)  # 1980-01-01 00:00:00 as DOS time and date


def deflate_fragment(data: bytes, level: int = 6) -> bytes:
    """Raw deflate of ``data`` ending on a byte boundary, with no final block."""
    comp = zlib.compressobj(level, zlib.DEFLATED, -15)
    return comp.compress(data) + comp.flush(zlib.Z_FULL_FLUSH)


class FragmentWriter:
    """Streams data into one fragment, tracking its CRC and lengths."""

    def __init__(self, sink, level: int = 6):
        self.sink = sink
        self.comp = zlib.compressobj(level, zlib.DEFLATED, -15)
        self.crc = 0
        self.raw = 0
        self.size = 0

    def write(self, data: bytes) -> None:
        self.crc = zlib.crc32(data, self.crc)
        self.raw += len(data)
        out = self.comp.compress(data)
        self.size += len(out)
        self.sink.write(out)

    def close(self) -> None:
        out = self.comp.flush(zlib.Z_FULL_FLUSH)
        self.size += len(out)
        self.sink.write(out)


# The three functions below follow crc32_combine of zlib (Copyright (C) 1995-2024 Jean-loup Gailly
# and Mark Adler, zlib licence), rewritten in Python.
def _gf2_times(matrix: list[int], vector: int) -> int:
    total, row = 0, 0
    while vector:
        if vector & 1:
            total ^= matrix[row]
        vector >>= 1
        row += 1
    return total


def _gf2_square(matrix: list[int]) -> list[int]:
    return [_gf2_times(matrix, matrix[n]) for n in range(32)]


def crc32_combine(crc1: int, crc2: int, len2: int) -> int:
    """CRC-32 of ``A + B`` from ``crc32(A)``, ``crc32(B)`` and ``len(B)``.

    Appending ``len2`` zero bytes to ``A`` is a linear map on the CRC register;
    it is applied by repeated squaring of the one-zero-bit operator.
    """
    if len2 <= 0:
        return crc1
    odd = [_CRC_POLY] + [1 << n for n in range(31)]  # operator for one zero bit
    even = _gf2_square(odd)  # two zero bits
    odd = _gf2_square(even)  # four zero bits
    while True:
        even = _gf2_square(odd)  # first pass: one zero byte
        if len2 & 1:
            crc1 = _gf2_times(even, crc1)
        len2 >>= 1
        if not len2:
            break
        odd = _gf2_square(even)
        if len2 & 1:
            crc1 = _gf2_times(odd, crc1)
        len2 >>= 1
        if not len2:
            break
    return crc1 ^ crc2


def local_header(name: str, crc: int, compressed: int, raw: int) -> bytes:
    """Local file header of a deflated member whose sizes and CRC are known up front."""
    encoded = name.encode("utf-8")
    flags = 0 if encoded.isascii() else 0x800
    if compressed >= ZIP64_LIMIT or raw >= ZIP64_LIMIT:
        extra = struct.pack("<HHQQ", 1, 16, raw, compressed)
        sizes = (_ZIP64_MARKER, _ZIP64_MARKER)
        version = 45
    else:
        extra, sizes, version = b"", (compressed, raw), 20
    time, date = _DOS_EPOCH
    return struct.pack("<IHHHHHIIIHH", 0x04034B50, version, flags, 8, time, date, crc, sizes[0], sizes[1],
                       len(encoded), len(extra)) + encoded + extra


def central_directory(name: str, crc: int, compressed: int, raw: int, offset: int, cd_offset: int) -> bytes:
    """Central directory, and end records, of an archive holding one member at ``offset``."""
    encoded = name.encode("utf-8")
    flags = 0 if encoded.isascii() else 0x800
    extra_fields = []
    size_fields = [compressed, raw]
    if raw >= ZIP64_LIMIT or compressed >= ZIP64_LIMIT:
        extra_fields += [raw, compressed]
        size_fields = [_ZIP64_MARKER, _ZIP64_MARKER]
    offset_field = offset
    if offset >= ZIP64_LIMIT:
        extra_fields.append(offset)
        offset_field = _ZIP64_MARKER
    extra = struct.pack("<HH", 1, 8 * len(extra_fields)) + struct.pack(f"<{len(extra_fields)}Q", *extra_fields) \
        if extra_fields else b""
    version = 45 if extra_fields else 20
    time, date = _DOS_EPOCH
    entry = struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, version, version, flags, 8, time, date, crc,
                        size_fields[0], size_fields[1], len(encoded), len(extra), 0, 0, 0, 0,
                        offset_field) + encoded + extra
    cd_size = len(entry)
    tail = b""
    if cd_offset >= ZIP64_LIMIT or extra_fields:
        zip64_end = cd_offset + cd_size
        tail += struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, 1, 1, cd_size, cd_offset)
        tail += struct.pack("<IIQI", 0x07064B50, 0, zip64_end, 1)
        tail += struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 1, 1, cd_size,
                            _ZIP64_MARKER if cd_offset >= ZIP64_LIMIT else cd_offset, 0)
    else:
        tail += struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 1, 1, cd_size, cd_offset, 0)
    return entry + tail
