"""Rendering a sorted DataFrame into per-task text fragments, for single-file deliveries.

A delivery must be one file, yet no task should have to hold or render a
whole delivery. Rows are range-sorted by delivery key and delivery order, so
each task holds contiguous slices. Spark renders each row as delimited text
(the dialect of Python's ``csv`` module: ``;``, CRLF, minimal quoting with
doubled quotes, NULL as empty, ``yyyy-MM-dd HH:mm:ss`` timestamps); the task
writes the text of a slice into a fragment file, optionally deflated, and
reports one small row per fragment.
A later step joins the fragments of a delivery in order.
"""

from __future__ import annotations

import csv
import io
import uuid
import zlib
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampNTZType, TimestampType

from hydrofeed.sinks.storage import filesystem, join_path
from hydrofeed.sinks.zipformat import FragmentWriter

FRAGMENT_SCHEMA = "key string, member string, part int, path string, crc long, raw long, size long, rows long"
COPY_CHUNK = 8 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    return pa.schema([(n, kinds[t]) for n, t in (f.strip().split(" ") for f in ddl.split(","))])


def line_of(df: DataFrame, columns: Sequence[str]) -> Column:
    """A row's delimited text with its line end, as one expression, so that no row passes through Python by itself."""
    fields = []
    for name in columns:
        kind, text = df.schema[name].dataType, F.col(name).cast("string")
        if isinstance(kind, (TimestampType, TimestampNTZType)):
            text = F.substring_index(text, ".", 1)
        elif isinstance(kind, BooleanType):
            text = F.initcap(text)
        elif isinstance(kind, StringType):
            text = F.when(text.rlike('[;"\\r\\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
        fields.append(F.coalesce(text, F.lit("")))
    if len(fields) == 1:  # an empty line would be no row
        fields = [F.when(fields[0] == "", '""').otherwise(fields[0])]
    return F.concat(F.concat_ws(";", *fields), F.lit("\r\n"))


def header_line(names: Sequence[str]) -> bytes:
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", lineterminator="\r\n").writerow(list(names))
    return buf.getvalue().encode("utf-8")


class PlainWriter:
    """Same interface as :class:`FragmentWriter`, without compression."""

    def __init__(self, sink):
        self.sink, self.crc, self.raw, self.size = sink, 0, 0, 0

    def write(self, data: bytes) -> None:
        self.crc = zlib.crc32(data, self.crc)
        self.raw += len(data)
        self.size += len(data)
        self.sink.write(data)

    def close(self) -> None:
        pass


def _fragment_writer(staging: str, compress: bool):
    def write(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, stage = filesystem(staging)
        done, current = [], None

        def close(cur):
            cur["writer"].close()
            cur["stream"].close()
            w = cur["writer"]
            done.append({"key": cur["key"], "member": cur["member"], "part": part, "path": cur["path"],
                         "crc": w.crc, "raw": w.raw, "size": w.size, "rows": cur["rows"]})

        for batch in batches:
            if batch.num_rows == 0:
                continue
            runs = pc.run_end_encode(batch.column("_key"))
            cuts = [0, *runs.run_ends.to_pylist()]
            # The lines of each delivery in this batch, joined.
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch.column("_line").cast(pa.binary())), b"")
            for key, text, lo, hi in zip(runs.values.to_pylist(), texts, cuts, cuts[1:]):
                if current is None or current["key"] != key:
                    if current is not None:
                        close(current)
                    folder = join_path(stage, uuid.uuid5(uuid.NAMESPACE_URL, key).hex)
                    fs.create_dir(folder, recursive=True)
                    path = join_path(folder, f"{part:08d}-{attempt}-{uuid.uuid4().hex}.frag")
                    stream = fs.open_output_stream(path)
                    writer = FragmentWriter(stream) if compress else PlainWriter(stream)
                    current = {"key": key, "member": batch.column("_member")[lo].as_py(), "path": path, "stream": stream,
                               "writer": writer, "rows": 0}
                current["writer"].write(text.as_py())
                current["rows"] += hi - lo
        if current is not None:
            close(current)
        yield pa.RecordBatch.from_pylist(done, schema=arrow_schema(FRAGMENT_SCHEMA))

    return write


def write_fragments(rows: DataFrame, staging: str, columns: Sequence[str], order: Sequence[str],
                    compress: bool) -> list:
    """Range-sort ``rows`` (with ``_key`` and ``_member``) and render them into fragments.

    Returns one small row per fragment; their number is bounded by the number
    of sorted partitions plus the number of deliveries.
    """
    ordered = rows.orderBy("_key", *order).select("_key", "_member", line_of(rows, columns).alias("_line"))
    return ordered.mapInArrow(_fragment_writer(staging, compress), FRAGMENT_SCHEMA).collect()


def sorted_fragments(fragments: list) -> dict[str, list]:
    """Fragments grouped by delivery key, in delivery order."""
    grouped: dict[str, list] = defaultdict(list)
    for f in fragments:
        grouped[f.key].append(f)
    return {k: sorted(v, key=lambda f: f.part) for k, v in sorted(grouped.items())}
