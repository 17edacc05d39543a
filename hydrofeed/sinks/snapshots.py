"""Replace chosen snapshot months of a table partitioned by ``ref_date``, and nothing else."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = re.compile(r"^\d{8}$")


def refresh_snapshot(mart: DataFrame, keys: Iterable[str], target: str, table: str | None = None) -> None:
    """Make the ``target`` partitions of ``keys`` hold exactly the mart's rows for them.

    Keys with rows are replaced by one dynamic partition overwrite; a key
    without rows is emptied by a static overwrite of its partition with no
    rows. Every other partition is left untouched, and running it again gives
    the same target. ``target`` is addressed through a catalog table: ``table``
    when given, else a temporary external table over the path, dropped after
    (the files stay).
    """
    keys = sorted(set(keys))
    for k in keys:
        if not _KEY.match(k):
            raise ValueError(f"snapshot key must be yyyyMMdd: {k!r}")
    spark = mart.sparkSession
    chosen = mart.where(F.col("ref_date").isin(*keys))
    columns = [c for c in mart.columns if c != "ref_date"]
    name = table or f"hydrofeed_refresh_{uuid.uuid4().hex[:12]}"
    if table is None:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mart.schema.fields)
        location = target.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY (ref_date) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous_mode = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        present = {r.ref_date for r in chosen.select("ref_date").distinct().collect()}
        chosen.select(*columns, "ref_date").write.insertInto(name, overwrite=True)
        view = f"hydrofeed_refresh_rows_{uuid.uuid4().hex[:12]}"
        chosen.select(*columns, "ref_date").createOrReplaceTempView(view)
        for k in keys:
            if k not in present:
                cols = ", ".join(f"`{c}`" for c in columns)
                spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (ref_date = '{k}') "
                          f"SELECT {cols} FROM {view} WHERE ref_date = '{k}'")
        spark.catalog.dropTempView(view)
    finally:
        spark.conf.set(mode_key, previous_mode)
        if table is None:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_snapshots(spark, target: str, schema: str) -> DataFrame:
    """The partitioned target read back with its declared schema (``ref_date`` as text)."""
    return spark.read.schema(schema).parquet(target)
