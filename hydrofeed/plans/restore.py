"""What the receiving service holds, rebuilt from the archives that it was sent."""

from __future__ import annotations

import struct
import zipfile
import zlib

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.operators.sizing import partitions_for
from hydrofeed.sinks.archives import list_archives
from hydrofeed.sinks.naming import TELEMETRY_HEADER
from hydrofeed.sinks.storage import dealt_evenly, ensure_on_executors, filesystem, join_path, scratch_path

LINES = pa.schema([("path", pa.string()), ("damaged", pa.bool_()), *((c, pa.string()) for c in TELEMETRY_HEADER)])


def _is_whole(archive) -> bool:
    """Whether every member can be read to its end and has its checksum. Failures of the file system are raised."""
    try:
        with zipfile.ZipFile(archive) as z:
            return z.testzip() is None
    except (zipfile.BadZipFile, zlib.error, struct.error, EOFError, RuntimeError, ValueError):
        return False


def _read_sent(batches):
    """The lines of every whole archive; one row that says so for a damaged one."""
    as_text = csv.ConvertOptions(column_types={c: pa.string() for c in TELEMETRY_HEADER}, include_columns=TELEMETRY_HEADER, strings_can_be_null=True, null_values=[""])
    for path in (p for b in batches for p in b.column("path").to_pylist()):
        fs, inside = filesystem(path)
        with fs.open_input_file(inside) as archive:
            if not _is_whole(archive):
                yield pa.RecordBatch.from_pylist([{"path": path, "damaged": True}], schema=LINES)
                continue
            archive.seek(0)
            with zipfile.ZipFile(archive) as z:
                for member in z.namelist():
                    with z.open(member) as f, csv.open_csv(f, parse_options=csv.ParseOptions(delimiter=";"), convert_options=as_text) as lines:
                        for batch in lines:
                            n = batch.num_rows
                            yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array([False] * n), *batch.columns], schema=LINES)


def restore_sent(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(held, damaged)`` from the telemetry archives in ``folder``, and from nothing else.

    ``held`` has ``type, name, timestamp, Value, sent_at, archives``: for every bucket the value in the latest
    archive that holds it, by the time in the archive's name, NULL if it is empty there, and how many archives hold
    it. ``damaged`` lists ``archive``, the names of those that can't be read whole; none of their lines count.
    """
    ensure_on_executors(spark)
    kept = scratch_path(spark, "restored")
    # Listed by name, since Spark's own file sources pass over empty files, which are damaged archives too.
    names = [(join_path(folder, name),) for name in list_archives(folder)]
    dealt_evenly(spark, names, "path string").mapInArrow(_read_sent, "path string, damaged boolean, name string, timestamp string, Value string").write.parquet(kept)
    lines = spark.read.parquet(kept).withColumn("archive", F.element_at(F.split("path", "/"), -1))
    parts = r"^(.+?)-.*_(\d{14})\.zip$"
    sent = lines.where("not damaged").select(
        F.regexp_extract("archive", parts, 1).alias("type"), "name", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.to_timestamp_ntz(F.regexp_extract("archive", parts, 2), F.lit("yyyyMMddHHmmss")).alias("sent_at"), F.col("Value").cast("double").alias("Value"))
    # One shuffle serves both steps: what each archive says of a bucket, and the latest of them.
    dealt = sent.repartition(partitions_for(lines, 2_000_000), "name", "timestamp")
    said = dealt.groupBy("type", "name", "timestamp", "sent_at").agg(F.max("Value").alias("Value"))
    held = said.groupBy("type", "name", "timestamp").agg(
        F.max_by("Value", "sent_at").alias("Value"), F.max("sent_at").alias("sent_at"), F.count("sent_at").alias("archives"))
    return held, lines.where("damaged").select("archive")
