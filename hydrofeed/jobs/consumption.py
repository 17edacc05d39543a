"""Consumption delivery jobs: snapshots, period resolution, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.jobs import params as P
from hydrofeed.jobs.tables import Tables
from hydrofeed.plans import consumption as plan


def consumption_snapshot(spark: SparkSession, tables_dir: str, key: str = "20240201") -> DataFrame:
    return plan.consumption_snapshot(Tables(spark, tables_dir).mart, key)


def resolve_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.resolve_periods(Tables(spark, tables_dir).requests)


def default_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.default_period(Tables(spark, tables_dir).requests)


def select_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.select_periods(t.mart, t.requests)


def consumption_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every requested snapshot, one delivery per distinct period."""
    t = Tables(spark, tables_dir)
    return plan.consumption_feed(t.mart, t.requests)


def consumption_scheduled_run(spark: SparkSession, tables_dir: str, as_of=P.CONSUMPTION_AS_OF) -> DataFrame:
    """The regular export at ``as_of``: the snapshot of the previous month."""
    period = plan.scheduled_period(as_of)
    return plan.consumption_snapshot(Tables(spark, tables_dir).mart, period.strftime("%Y%m%d"))


def consumption_snapshot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.snapshot_totals(Tables(spark, tables_dir).mart)


def consumption_missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.missing_periods(t.mart, t.requests)
