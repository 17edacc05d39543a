"""Loading the tables a job reads from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hydrofeed.sources import (read_equipment, read_mart, read_measure, read_points,
                               read_registry_table, read_requests, read_table)


@dataclass
class Tables:
    spark: SparkSession
    root: str

    @property
    def measure(self) -> DataFrame:
        return read_measure(self.spark, self.root)

    @property
    def points(self) -> DataFrame:
        return read_points(self.spark, self.root)

    @property
    def equipment(self) -> DataFrame:
        return read_equipment(self.spark, self.root)

    @property
    def registry(self) -> DataFrame:
        return read_registry_table(self.spark, self.root)

    @property
    def versions(self) -> DataFrame:
        return read_table(self.spark, self.root, "registry_versions")

    @property
    def mart(self) -> DataFrame:
        return read_mart(self.spark, self.root)

    @property
    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.root)
