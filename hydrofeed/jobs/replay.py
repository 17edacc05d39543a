"""Jobs that replay the polling schedule: one run, every run of a period, what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.plans import replay
from hydrofeed.plans.telemetry import scheduled_run


def telemetry_scheduled_run(spark: SparkSession, tables_dir: str, as_of=P.RUN_AS_OF,
                            hours: float = 2) -> DataFrame:
    """Rows one polling run at ``as_of`` sends: last two hours over readings received by then."""
    t = Tables(spark, tables_dir)
    return scheduled_run(t.measure, t.points, t.equipment, t.registry, as_of, hours)


def replay_runs(spark: SparkSession, tables_dir: str, from_ts=P.EXPORT_START, to_ts=P.EXPORT_END) -> DataFrame:
    """Every 30-minute run of the period, each over its trailing two hours, in one job."""
    t = Tables(spark, tables_dir)
    return replay.replay_runs(t.measure, t.points, t.equipment, t.registry, from_ts, to_ts)


def run_resend_revisions(spark: SparkSession, tables_dir: str, from_ts=P.EXPORT_START,
                         to_ts=P.EXPORT_END) -> DataFrame:
    """Buckets whose value changed between the runs that sent them."""
    return replay.resend_revisions(replay_runs(spark, tables_dir, from_ts, to_ts))
