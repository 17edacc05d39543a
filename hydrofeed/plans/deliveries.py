"""Turning feeds into deliveries: archives per network, chunk or period, manifests,
no-data notices and publication to the shared drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrofeed.functions import NETWORKS, ntz_literal
from hydrofeed.operators.chunks import Chunk, chunk_frame
from hydrofeed.operators.filters import TimeLike, as_datetime
from hydrofeed.sinks import archives, naming
from hydrofeed.sinks.storage import filesystem, join_path


def deliver_run(feed: DataFrame, target: str, as_of: TimeLike, source: str) -> DataFrame:
    """One archive per network with rows, stamped with the run instant; returns the manifest."""
    stamp = naming.telemetry_stamp(ntz_literal(as_datetime(as_of)))
    return archives.write_archives(
        feed, target, naming.telemetry_zip(F.col("type"), source, stamp), naming.telemetry_member(source, stamp),
        columns=naming.TELEMETRY_HEADER, order=("timestamp", "name"))


def run_notices(spark: SparkSession, manifest: DataFrame, as_of: TimeLike, source: str,
                networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Networks of a run that delivered nothing: ``type, zip_name`` that was not written."""
    stamp = as_datetime(as_of).strftime("%Y%m%d%H%M%S")
    expected = spark.createDataFrame([(n, f"{n}-{source}_{stamp}.zip") for n in networks],
                                     "type string, zip_name string")
    return expected.join(manifest.select("zip_name"), "zip_name", "left_anti").select("type", "zip_name")


def _chunk_names(spark: SparkSession, plan: Sequence[Chunk], source: str) -> DataFrame:
    stamp = naming.telemetry_stamp(F.col("chunk_start"))
    return chunk_frame(spark, list(plan)).select("chunk", "chunk_start", stamp.alias("_stamp"))


def backfill_manifest(backfill: DataFrame, plan: Sequence[Chunk], source: str) -> DataFrame:
    """One row per (chunk, network) delivery with rows: file names and row count."""
    spark = backfill.sparkSession
    counts = backfill.groupBy("chunk", "type").agg(F.count(F.lit(1)).alias("rows"))
    names = _chunk_names(spark, plan, source)
    return counts.join(F.broadcast(names), "chunk", "inner").select(
        "chunk", "type", naming.telemetry_member(source, F.col("_stamp")).alias("csv_name"),
        naming.telemetry_zip(F.col("type"), source, F.col("_stamp")).alias("zip_name"), "rows")


def empty_deliveries(backfill: DataFrame, plan: Sequence[Chunk],
                     networks: Sequence[str] = NETWORKS) -> DataFrame:
    """Expected (chunk, network) deliveries without rows: the no-data notices of a backfill."""
    spark = backfill.sparkSession
    expected = spark.createDataFrame([(c.index, n) for c in plan for n in networks], "chunk int, type string")
    present = backfill.select("chunk", "type").distinct()
    return expected.join(present, ["chunk", "type"], "left_anti")


def deliver_backfill(backfill: DataFrame, plan: Sequence[Chunk], target: str, source: str,
                     resume: bool = True) -> DataFrame:
    """One archive per (chunk, network) with rows, stamped with the chunk start.

    With ``resume`` deliveries that already carry a commit record are skipped,
    so a stopped backfill continues where it stopped.
    """
    names = _chunk_names(backfill.sparkSession, plan, source)
    rows = backfill.join(F.broadcast(names), "chunk", "inner")
    return archives.write_archives(
        rows, target, naming.telemetry_zip(F.col("type"), source, F.col("_stamp")),
        naming.telemetry_member(source, F.col("_stamp")), columns=naming.TELEMETRY_HEADER,
        order=("timestamp", "name"), skip_committed=resume)


def deliver_consumption(rows: DataFrame, target: str, source: str) -> DataFrame:
    """One archive per ``period_date`` with the five delivered columns."""
    stem = naming.consumption_stem(source, F.col("period_date"))
    return archives.write_archives(
        rows, target, F.concat(stem, F.lit(".zip")), F.concat(stem, F.lit(".csv")),
        columns=naming.CONSUMPTION_HEADER, order=("datetime", "tag"))


def publish(staged: dict[str, str], drop: str) -> list[str]:
    """Move the archives of each staging folder into ``drop``, under the given prefix.

    ``staged`` maps a staging folder to its prefix in the drop ('' for the
    root). Each archive is first moved to a temporary name in its destination
    folder and then renamed, so only complete objects ever appear. Staging and
    drop must be on the same file system. Returns the published paths.
    """
    published = []
    dfs, dbase = filesystem(drop)
    for folder, prefix in staged.items():
        _, sbase = filesystem(folder)
        for rel in archives.list_archives(folder):
            dest_dir = join_path(dbase, prefix) if prefix else dbase
            dfs.create_dir(dest_dir, recursive=True)
            final = join_path(dest_dir, rel.rsplit("/", 1)[-1])
            tmp = final + ".part"
            dfs.move(join_path(sbase, rel), tmp)
            dfs.move(tmp, final)
            published.append(final[len(dbase):].lstrip("/"))
    return published


def deliver_polling_run(measure: DataFrame, points: DataFrame, equipment: DataFrame, registry: DataFrame,
                        as_of: TimeLike, target: str, source: str, hours: float = 2,
                        width="2 minutes") -> tuple[DataFrame, DataFrame]:
    """One polling run end to end: ``(manifest, notices)``.

    Each network with rows gets its archive; a network without rows gets a
    no-data notice and never stops the other. A failed write raises.
    """
    from hydrofeed.plans.telemetry import scheduled_run

    feed = scheduled_run(measure, points, equipment, registry, as_of, hours, width)
    manifest = deliver_run(feed, target, as_of, source)
    return manifest, run_notices(measure.sparkSession, manifest, as_of, source)


def deliver_requested_periods(mart: DataFrame, requests: DataFrame, target: str,
                              source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Consumption requests end to end: ``(manifest, missing, rejected)``.

    One archive per distinct resolved period with rows; ``missing`` lists the
    requested periods without a snapshot (the no-data notices) and ``rejected``
    the requests whose period could not be read, which are never defaulted.
    """
    from hydrofeed.plans import consumption

    manifest = deliver_consumption(consumption.consumption_feed(mart, requests), target, source)
    missing = consumption.missing_periods(mart, requests)
    rejected = consumption.resolve_periods(requests).where(F.col("kind") == "rejected").select("request_id")
    return manifest, missing, rejected


def deliver_scheduled_consumption(mart: DataFrame, as_of: TimeLike, target: str,
                                  source: str) -> tuple[DataFrame, DataFrame]:
    """The regular consumption export at ``as_of``: ``(manifest, notice)``.

    Delivers the snapshot of the month before ``as_of`` as one archive; a
    re-run for the same month replaces that archive and no other. ``notice``
    holds one row (``period_date``, ``ref_key``) when the snapshot is empty.
    """
    from hydrofeed.plans import consumption

    period = consumption.scheduled_period(as_of)
    key = period.strftime("%Y%m%d")
    rows = consumption.consumption_snapshot(mart, key).withColumn("period_date", F.lit(period))
    manifest = deliver_consumption(rows, target, source)
    spark = mart.sparkSession
    empty = manifest.limit(1).count() == 0
    notice = spark.createDataFrame([(period, key)] if empty else [], "period_date date, ref_key string")
    return manifest, notice
