"""ZIP deliveries: one deflated archive per delivery holding one delimited file.

Spark has no ZIP codec, so executors build the archives, in two steps:

1. Rows are range-sorted by delivery and delivery order, so every task holds a
   contiguous slice of one or more deliveries. Each task renders its slice as
   text and deflates it into an independent, byte-aligned fragment (its own
   compressor, flushed without a final block), recording CRC and lengths. A
   large delivery is therefore compressed by as many tasks as it spans.
2. One small task per delivery lays the fragments end to end behind a header,
   closes the stream with an empty final block and writes the ZIP directory;
   the member CRC is combined from the fragment CRCs. It only copies
   compressed bytes.

Archives are written under a temporary name and renamed into place when
complete, then a commit record (with the fragment offsets) is written; a
retried task can only ever replace an archive with an identical one, and a
partial archive is never visible under its final name. The offsets let a
reader inflate the fragments of one archive in parallel.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.sinks.fragments import (COPY_CHUNK, arrow_schema, header_line, sorted_fragments,
                                       write_fragments)
from hydrofeed.sinks.storage import dealt_evenly, ensure_on_executors, filesystem, join_path
from hydrofeed.sinks.zipformat import FINAL_BLOCK, central_directory, crc32_combine, deflate_fragment, local_header

MANIFEST_SCHEMA = "zip_name string, member_name string, rows long, bytes long"
COMMITTED = "_committed"

def _assembler(target: str, staging: str):
    """``mapInArrow`` function: join the fragments of each delivery into its archive and commit it."""

    def assemble(batches):
        fs, base = filesystem(target)
        _, stage = filesystem(staging)
        fs.create_dir(join_path(base, COMMITTED), recursive=True)
        out = []
        for batch in batches:
            for plan in batch.column("plan").to_pylist():
                p = json.loads(plan)
                header = bytes.fromhex(p["header"])
                head_frag = deflate_fragment(header)
                size = len(head_frag) + sum(f["size"] for f in p["fragments"]) + len(FINAL_BLOCK)
                lhead = local_header(p["member_name"], p["crc"], size, p["raw"])
                tmp = join_path(stage, f"{p['zip_name']}.{uuid.uuid4().hex}.part")
                offsets = [[len(lhead), len(head_frag), len(header)]]
                with fs.open_output_stream(tmp) as sink:
                    sink.write(lhead)
                    sink.write(head_frag)
                    pos = len(lhead) + len(head_frag)
                    for frag in p["fragments"]:
                        with fs.open_input_stream(frag["path"]) as src:
                            while chunk := src.read(COPY_CHUNK):
                                sink.write(chunk)
                        offsets.append([pos, frag["size"], frag["raw"]])
                        pos += frag["size"]
                    sink.write(FINAL_BLOCK)
                    pos += len(FINAL_BLOCK)
                    sink.write(central_directory(p["member_name"], p["crc"], size, p["raw"], 0, pos))
                total = fs.get_file_info(tmp).size
                fs.move(tmp, join_path(base, p["zip_name"]))
                record = {"zip_name": p["zip_name"], "member_name": p["member_name"], "rows": p["rows"],
                          "bytes": total, "fragments": offsets}
                marker = join_path(base, COMMITTED, f"{p['zip_name']}.json")
                with fs.open_output_stream(marker + ".part") as f:
                    f.write(json.dumps(record).encode("utf-8"))
                fs.move(marker + ".part", marker)
                out.append({"zip_name": p["zip_name"], "member_name": p["member_name"], "rows": p["rows"],
                            "bytes": total})
        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema(MANIFEST_SCHEMA))

    return assemble


def committed_archives(spark: SparkSession, target: str) -> DataFrame:
    """Commit records of the archives in ``target``: the deliveries already made."""
    fs, base = filesystem(target)
    from pyarrow import fs as pafs

    folder = join_path(base, COMMITTED)
    info = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    records = []
    for item in info:
        if item.is_file and item.path.endswith(".json"):
            with fs.open_input_stream(item.path) as f:
                r = json.loads(f.read().decode("utf-8"))
            records.append((r["zip_name"], r["member_name"], int(r["rows"]), int(r["bytes"])))
    return spark.createDataFrame(records, MANIFEST_SCHEMA)


def write_archives(df: DataFrame, target: str, zip_name: Column, member_name: Column,
                   columns: Sequence[str], order: Sequence[str], header: Sequence[str] | None = None,
                   skip_committed: bool = False) -> DataFrame:
    """Write one ZIP per distinct ``zip_name`` into ``target``; return the manifest.

    ``columns`` are written in that order (the header defaults to their names),
    rows sorted by ``order`` inside each archive. With ``skip_committed``,
    deliveries that already have a commit record are left alone, so a stopped
    run can be resumed. The manifest lists the archives written by this call.
    Only per-fragment and per-delivery bookkeeping reaches the driver.
    """
    spark = df.sparkSession
    ensure_on_executors(spark)
    staging = join_path(target, f"_staging-{uuid.uuid4().hex[:12]}")
    rows = df.withColumn("_zip_name", zip_name).withColumn("_member_name", member_name)
    if skip_committed:
        done = committed_archives(spark, target).select(F.col("zip_name").alias("_zip_name"))
        rows = rows.join(done, "_zip_name", "left_anti")
    rows = rows.select(F.col("_zip_name").alias("_key"), F.col("_member_name").alias("_member"), *columns,
                       *[c for c in order if c not in columns])
    grouped = sorted_fragments(write_fragments(rows, staging, columns, order, compress=True))
    head = header_line(header or columns)
    head_crc = zlib.crc32(head)
    plans = []
    for name, frags in grouped.items():
        crc, raw = head_crc, len(head)
        for f in frags:
            crc = crc32_combine(crc, f.crc, f.raw)
            raw += f.raw
        plans.append((json.dumps({
            "zip_name": name, "member_name": frags[0].member, "header": head.hex(), "crc": crc, "raw": raw,
            "rows": sum(f.rows for f in frags),
            "fragments": [{"path": f.path, "size": f.size, "raw": f.raw} for f in frags]}),))
    manifest = []
    if plans:
        plan_df = dealt_evenly(spark, plans, "plan string")
        manifest = plan_df.mapInArrow(_assembler(target, staging), MANIFEST_SCHEMA).collect()
    fs, stage = filesystem(staging)
    if fs.get_file_info(stage).type.name == "Directory":
        fs.delete_dir(stage)
    return spark.createDataFrame([tuple(r) for r in manifest], MANIFEST_SCHEMA)


def list_archives(target: str) -> list[str]:
    """Paths of the archives directly in ``target`` (not in staging or commit folders)."""
    from pyarrow import fs as pafs

    fs, base = filesystem(target)
    info = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    out = []
    for item in info:
        rel = item.path[len(base):].lstrip("/")
        if item.is_file and rel.endswith(".zip") and not any(p.startswith("_") for p in rel.split("/")):
            out.append(rel)
    return sorted(out)


class _Inflater(io.RawIOBase):
    """A readable stream of one raw-deflate byte range of a file, inflated on demand."""

    def __init__(self, handle, offset: int, size: int):
        self.handle, self.pos, self.left = handle, offset, size
        self.inflate = zlib.decompressobj(-15)
        self.pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.pending and self.left > 0:
            chunk = self.handle.read_at(min(COPY_CHUNK, self.left), self.pos)
            self.pos += len(chunk)
            self.left -= len(chunk)
            self.pending = self.inflate.decompress(chunk)
        n = min(len(buffer), len(self.pending))
        buffer[:n] = self.pending[:n]
        self.pending = self.pending[n:]
        return n


def _archive_pieces(target: str) -> list[tuple[str, str, int, int, bool]]:
    """Units of parallel reading: ``(path, member, offset, size, skip_header)`` per fragment of
    a committed archive, or ``(path, '', -1, -1, True)`` for a whole archive without a record."""
    fs, base = filesystem(target)
    pieces = []
    for rel in list_archives(target):
        marker = join_path(base, COMMITTED, f"{rel}.json")
        record = None
        if "/" not in rel and fs.get_file_info(marker).type.name == "File":
            with fs.open_input_stream(marker) as f:
                record = json.loads(f.read().decode("utf-8"))
        if record and record.get("fragments"):
            for offset, size, _raw in record["fragments"][1:]:
                pieces.append((rel, record["member_name"], offset, size, False))
        else:
            pieces.append((rel, "", -1, -1, True))
    return pieces


def _piece_reader(target: str, names: Sequence[str]):
    schema = pa.schema([("path", pa.string()), ("member_name", pa.string())] + [(c, pa.string()) for c in names])
    fields = [f"f{i}" for i in range(len(names))]  # Arrow's names for columns without a header
    as_text = csv.ConvertOptions(column_types=dict.fromkeys(fields, pa.string()), include_columns=fields, strings_can_be_null=True, null_values=[""])
    dialect = csv.ParseOptions(delimiter=";", newlines_in_values=True)

    def lines(rel, member, stream, skip_header):
        if skip_header:
            stream.readline()
        if not stream.peek(1):
            return
        with csv.open_csv(stream, csv.ReadOptions(autogenerate_column_names=True), dialect, as_text) as reader:
            for batch in reader:
                yield pa.RecordBatch.from_arrays([pa.repeat(rel, batch.num_rows), pa.repeat(member, batch.num_rows), *batch.columns], schema=schema)

    def read(batches):
        import zipfile

        fs, base = filesystem(target)
        for batch in batches:
            for rel, member, offset, size, skip in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                with fs.open_input_file(join_path(base, rel)) as handle:
                    if offset >= 0:
                        stream = io.BufferedReader(_Inflater(handle, offset, size), COPY_CHUNK)
                        yield from lines(rel, member, stream, skip)
                        continue
                    with zipfile.ZipFile(handle) as zf:
                        for name in zf.namelist():
                            with zf.open(name) as f:
                                yield from lines(rel, name, io.BufferedReader(f, COPY_CHUNK), True)

    return read


def read_archives(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """Data lines of every archive in ``target``: ``path, member_name`` and ``columns`` as text.

    Committed archives are read fragment by fragment in parallel (the commit
    record holds the offsets); other archives are streamed whole. An empty
    field reads as NULL.
    """
    ensure_on_executors(spark)
    names = list(columns)
    schema = "path string, member_name string, " + ", ".join(f"`{c}` string" for c in names)
    pieces = _archive_pieces(target)
    listing = dealt_evenly(spark, pieces, "path string, member string, offset long, size long, skip boolean")
    return listing.mapInArrow(_piece_reader(target, names), schema)


def archive_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """``path, rows``: data lines (header excluded) of every archive under ``target``."""
    ensure_on_executors(spark)
    pieces = _archive_pieces(target)
    listing = dealt_evenly(spark, pieces, "path string, member string, offset long, size long, skip boolean")
    lines = listing.mapInArrow(_piece_reader(target, ["_line"]), "path string, member_name string, _line string")
    counted = lines.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    listed = spark.createDataFrame([(p,) for p in list_archives(target)], "path string")
    rows = F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    return listed.join(counted, "path", "left").select("path", rows)
