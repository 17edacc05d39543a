"""The ZIP container written from joined fragments reads back with standard tools."""

from __future__ import annotations

import io
import random
import shutil
import subprocess
import zipfile
import zlib

import pytest

from hydrofeed.sinks import zipformat


def build(parts: list[bytes], name: str = "DATA.csv") -> bytes:
    crc, raw = 0, 0
    for p in parts:
        crc = zipformat.crc32_combine(crc, zlib.crc32(p), len(p))
        raw += len(p)
    data = b"".join(zipformat.deflate_fragment(p) for p in parts) + zipformat.FINAL_BLOCK
    head = zipformat.local_header(name, crc, len(data), raw)
    return head + data + zipformat.central_directory(name, crc, len(data), raw, 0, len(head) + len(data))


def sample_parts(seed: int) -> list[bytes]:
    # Text fragments made up for the test.
    rng = random.Random(seed)
    return [b"name;timestamp;Value\r\n"] + [
        "".join(f"SEN_{rng.randint(1, 99)};2024-01-01 00:00:{i % 60:02d};{rng.random()}\r\n"
                for i in range(rng.randint(0, 500))).encode() for _ in range(rng.randint(1, 6))]


@pytest.mark.parametrize("seed", range(5))
def test_crc_combine_matches_whole(seed):
    parts = sample_parts(seed)
    crc = 0
    for p in parts:
        crc = zipformat.crc32_combine(crc, zlib.crc32(p), len(p))
    assert crc == zlib.crc32(b"".join(parts))


@pytest.mark.parametrize("zip64", [False, True])
def test_archive_reads_back(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipformat, "ZIP64_LIMIT", 0)
    parts = sample_parts(7)
    blob = build(parts, "SRC_20240101000000.csv")
    with zipfile.ZipFile(io.BytesIO(blob)) as zf:
        assert zf.testzip() is None
        assert zf.read("SRC_20240101000000.csv") == b"".join(parts)
    if shutil.which("unzip"):
        path = tmp_path / "a.zip"
        path.write_bytes(blob)
        assert subprocess.run(["unzip", "-tq", str(path)], capture_output=True).returncode == 0
