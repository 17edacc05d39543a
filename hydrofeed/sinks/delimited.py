"""Semicolon-separated deliveries, as the receiving service reads them.

Dialect: ``;`` separator, a header row, CRLF line ends, fields quoted only
when needed with doubled quotes, NULL as an empty field and timestamps as
``yyyy-MM-dd HH:mm:ss`` (the dialect of Python's ``csv`` module, so numbers
are spelled as Python spells them). Each delivery is one file, written
without funnelling it through one task: sorted slices are rendered in
parallel (:mod:`hydrofeed.sinks.fragments`) and a small task per delivery
concatenates them behind the header, under a temporary name, then renames it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.sinks.fragments import COPY_CHUNK, arrow_schema, header_line, sorted_fragments, write_fragments
from hydrofeed.sinks.storage import dealt_evenly, ensure_on_executors, filesystem, join_path

# Options for reading the delivered files back with Spark's CSV reader.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

DELIVERY_FILE = "delivery.csv"
RESULT_SCHEMA = "path string, rows long, bytes long"


def _concatenate(target: str, staging: str):
    def assemble(batches):
        fs, base = filesystem(target)
        _, stage = filesystem(staging)
        out = []
        for batch in batches:
            for plan in batch.column("plan").to_pylist():
                p = json.loads(plan)
                tmp = join_path(stage, f"{uuid.uuid4().hex}.part")
                with fs.open_output_stream(tmp) as sink:
                    sink.write(bytes.fromhex(p["header"]))
                    for path in p["fragments"]:
                        with fs.open_input_stream(path) as src:
                            while chunk := src.read(COPY_CHUNK):
                                sink.write(chunk)
                final = join_path(base, p["path"])
                fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                size = fs.get_file_info(tmp).size
                fs.move(tmp, final)
                out.append({"path": p["path"], "rows": p["rows"], "bytes": size})
        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema(RESULT_SCHEMA))

    return assemble


def write_delimited(df: DataFrame, path: str, keys: Sequence[str] = ("type",),
                    order: Sequence[str] = ("timestamp", "name"), file_name: str = DELIVERY_FILE) -> DataFrame:
    """One file per delivery at ``<path>/<key>=<value>/.../<file_name>``, rows in ``order``.

    The key columns route the rows and are not written into the files; the
    folder names follow Spark's partition layout, so the deliveries read back
    as one table with the keys as columns. ``path`` must not exist yet.
    Returns ``path, rows, bytes`` per delivery.
    """
    spark = df.sparkSession
    ensure_on_executors(spark)
    fs, base = filesystem(path)
    if fs.get_file_info(base).type.name != "NotFound":
        raise FileExistsError(f"delivery folder already exists: {path}")
    fs.create_dir(base, recursive=True)
    columns = [c for c in df.columns if c not in keys]
    staging = join_path(path, f"_staging-{uuid.uuid4().hex[:12]}")
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
    rows = df.select(F.concat(folder, F.lit(f"/{file_name}")).alias("_key"), F.lit("").alias("_member"), *columns)
    grouped = sorted_fragments(write_fragments(rows, staging, columns, order, compress=False))
    head = header_line(columns).hex()
    plans = [(json.dumps({"path": k, "header": head, "rows": sum(f.rows for f in frags),
                          "fragments": [f.path for f in frags]}),) for k, frags in grouped.items()]
    result = []
    if plans:
        plan_df = dealt_evenly(spark, plans, "plan string")
        result = plan_df.mapInArrow(_concatenate(path, staging), RESULT_SCHEMA).collect()
    _, stage = filesystem(staging)
    if fs.get_file_info(stage).type.name == "Directory":
        fs.delete_dir(stage)
    return spark.createDataFrame([tuple(r) for r in result], RESULT_SCHEMA)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse delivered files back; ``schema`` names the file columns and the routing keys."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """A written telemetry feed parsed back: ``network, name, timestamp, Value``."""
    df = read_delimited(spark, path, "name string, timestamp timestamp_ntz, Value double, type string")
    return df.select(F.col("type").alias("network"), "name", "timestamp", "Value")
