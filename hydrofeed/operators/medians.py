"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bands for each doubling of a value.
BANDS = 64


def _band(value: Column) -> Column:
    """A whole number that never falls as a value of 0 or more grows; NaN comes last."""
    return (F.when(F.isnan(value), 1 << 40).when(value == float("inf"), 1 << 39).when(value > 0, F.floor(F.log2(value) * BANDS))
            .otherwise(-(1 << 40)).cast("long"))


def _upto(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``df`` with ``upto``, the sum of ``n`` over a group's rows so far."""
    return df.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys).orderBy(order)))


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of the non-NULL values, none below 0; of two middle ones, their mean.

    Equal values are counted before they are shuffled. Counts of a few thousand bands of values tell
    in which the middle lies, and only values of these bands are put in order, so a group may
    hold any share of all rows.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n")).withColumn("band", _band(F.col("value")))
    bands = _upto(counts.groupBy(*keys, "band").agg(F.sum("n").alias("n")), keys, "band")
    bands = bands.withColumn("total", F.sum("n").over(Window.partitionBy(*keys))).withColumn("below", F.col("upto") - F.col("n"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)

    def holds(rank: Column) -> Column:
        return (F.col("below") < rank) & (rank <= F.col("upto"))

    middle = bands.where(holds(low) | holds(high)).select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("band").alias("_band"), "total", F.col("below").alias("start"))
    same = [counts[k].eqNullSafe(middle[f"_{k}"]) for k in keys] + [counts["band"] == middle["_band"]]
    ordered = _upto(counts.join(middle, same), [*keys, "band"], "value").withColumn("upto", F.col("start") + F.col("upto")).withColumn("below", F.col("upto") - F.col("n"))
    return ordered.groupBy(*keys).agg(((F.max(F.when(holds(low), F.col("value"))) + F.max(F.when(holds(high), F.col("value")))) / 2).alias("median"))
