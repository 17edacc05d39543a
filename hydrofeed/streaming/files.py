"""A stream of Parquet files, each checked against the declared columns before it is read.

Spark fills a column that a file lacks with NULLs, so a faulty file would land as readings
without values. Here the stream is one of files: executors read their footers, and only
accepted files are read, by column name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hydrofeed.sinks.ingest import measure_ingest
from hydrofeed.sinks.storage import ensure_on_executors, filesystem, join_path
from hydrofeed.sources.tables import MEASURE_SCHEMA

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
REPORT_SCHEMA = "path string, fault string, rows bigint, batch_id bigint"


def footer_fault(footer: pa.Schema, declared: T.StructType) -> str | None:
    """The first declared column that a file lacks or holds as another type; order and further columns don't matter."""
    from pyspark.sql.pandas.types import from_arrow_type

    for field in declared.fields:
        at = footer.get_all_field_indices(field.name)
        try:
            if len(at) != 1 or from_arrow_type(footer.field(at[0]).type, prefer_timestamp_ntz=True) != field.dataType:
                return field.name
        except Exception as error:  # a type that Spark has no name for
            if "UNSUPPORTED" not in str(error):
                raise
            return field.name
    return None


def check_files(files: DataFrame, declared: T.StructType = MEASURE_SCHEMA) -> DataFrame:
    """``path, fault, rows`` of each file of the column ``path``; a rejected file gives 0 rows."""
    ensure_on_executors(files.sparkSession)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                fs, place = filesystem(path)
                with pq.ParquetFile(fs.open_input_file(place)) as file:
                    fault = footer_fault(file.schema_arrow, declared)
                    found.append((path, fault, 0 if fault else file.metadata.num_rows))
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["path", "fault", "rows"])

    return files.select("path").mapInArrow(check, "path string, fault string, rows bigint")


def stream_checked_files(spark: SparkSession, folder: str, process: Callable[[DataFrame, str], None], report: str, checkpoint: str,
                         declared: T.StructType = MEASURE_SCHEMA, files_per_batch: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Give ``process`` the readings of every accepted file that arrives in ``folder``, and list all files in ``report``.

    ``process`` takes a DataFrame of the declared columns and a name that stays the same if the micro-batch runs
    again. Only the paths of one micro-batch, ``files_per_batch`` at most, reach the driver.
    """
    query_id: Future[str] = Future()  # known once the query has started

    def handle(batch: DataFrame, batch_id: int) -> None:
        place = join_path(report, f"batch_id={batch_id}")
        check_files(batch.repartition(batch.sparkSession.sparkContext.defaultParallelism), declared).write.mode("overwrite").parquet(place)
        accepted = [r.path for r in batch.sparkSession.read.schema("path string, fault string").parquet(place).where("fault is null").collect()]
        if accepted:
            process(batch.sparkSession.read.schema(declared).parquet(*accepted), f"{query_id.result()}-{batch_id}")

    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", files_per_batch).load(folder).select("path"))
    query = (files.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 minutes"}))
             .foreachBatch(handle).start())
    query_id.set_result(query.id)
    return query


def stream_file_ingest(spark: SparkSession, folder: str, target: str, report: str, checkpoint: str, load: str = "stream",
                       trigger: dict | None = None) -> StreamingQuery:
    """Land the readings of accepted files in the day-partitioned table ``target`` as parts of ``load``, exactly once."""
    def land(readings: DataFrame, name: str) -> None:
        measure_ingest(readings, target, f"{load}.{name}")

    return stream_checked_files(spark, folder, land, report, checkpoint, trigger=trigger)


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """``path, fault, rows`` of every file that arrived."""
    return spark.read.schema(REPORT_SCHEMA).parquet(report).drop("batch_id")
