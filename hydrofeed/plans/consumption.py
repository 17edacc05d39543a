"""Consumption deliveries: monthly snapshots of the metered-consumption mart.

A request names a month as typed by an operator. Periods are resolved as a
column over the whole requests table, the distinct snapshot keys meet the
mart in one semi-join (pruned to those partitions when the mart is stored by
``ref_date``), and mart rows pass through as stored: no aggregation,
deduplication or casting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrofeed.functions import (parse_period, period_missing, previous_month,
                                 snapshot_key)
from hydrofeed.operators.filters import TimeLike, as_datetime

DELIVERY_COLUMNS = ("datetime", "tag", "value", "profit", "connections")


def resolve_periods(requests: DataFrame) -> DataFrame:
    """``request_id, kind, period_date``; kind is ``missing``, ``rejected`` or ``resolved``."""
    parsed = parse_period("period")
    kind = (F.when(period_missing("period"), "missing")
            .when(parsed.isNull(), "rejected").otherwise("resolved"))
    return requests.select("request_id", kind.alias("kind"), parsed.alias("period_date"))


def default_period(requests: DataFrame) -> DataFrame:
    """``request_id, period_date``: the resolved period, the month before the request when
    none was given, NULL when the period was rejected."""
    effective = F.when(period_missing("period"), previous_month("requested_at")).otherwise(parse_period("period"))
    return requests.select("request_id", effective.alias("period_date"))


def requested_keys(requests: DataFrame) -> DataFrame:
    """Distinct effective dates with their ``ref_key`` and how many requests ask for each."""
    effective = default_period(requests).where(F.col("period_date").isNotNull())
    return (effective.groupBy("period_date").agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("ref_key", snapshot_key("period_date")))


def consumption_snapshot(mart: DataFrame, key: str) -> DataFrame:
    """The five delivered columns of the snapshot whose ``ref_date`` equals ``key`` exactly."""
    return mart.where(F.col("ref_date") == F.lit(key)).select(*DELIVERY_COLUMNS)


def select_periods(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """All requested snapshots in one pass: mart rows whose ``ref_date`` is a requested key."""
    keys = requested_keys(requests).select(F.col("ref_key").alias("ref_date"))
    return mart.join(keys, "ref_date", "left_semi").select(*mart.columns)


def consumption_feed(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """``period_date`` plus the delivered columns for every distinct resolved period."""
    keys = requested_keys(requests).select("period_date", F.col("ref_key").alias("ref_date"))
    return mart.join(keys, "ref_date", "inner").select("period_date", *DELIVERY_COLUMNS)


def scheduled_period(as_of: TimeLike):
    """The month a regular export at ``as_of`` delivers: first day of the previous month."""
    import datetime as dt

    t = as_datetime(as_of)
    first = dt.date(t.year, t.month, 1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def missing_periods(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested effective dates whose snapshot key is absent from the mart."""
    present = mart.select(F.col("ref_date").alias("ref_key")).distinct()
    return requested_keys(requests).join(present, "ref_key", "left_anti").select("period_date", "ref_key",
                                                                                 "requests")


def _total(column: str):
    return F.sum(column).cast("double")


def snapshot_totals(mart: DataFrame) -> DataFrame:
    """Size and totals per snapshot, to reconcile before delivery.

    Sums are exact micro-unit integers turned to double at the end, so they do not depend
    on how the mart is partitioned.
    """
    return mart.groupBy("ref_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tag").alias("tags"),
        _total("value").alias("value_sum"),
        _total("profit").alias("profit_sum"),
        F.count_if(F.col("connections").isNull()).alias("connections_null"),
        F.min("datetime").alias("first_day"),
        F.max("datetime").alias("last_day"))
