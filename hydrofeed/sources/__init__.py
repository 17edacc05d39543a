"""Readers: Parquet tables, the delimited sensor registry and JDBC databases."""

from hydrofeed.sources.jdbc import scan_jdbc, scan_measure_jdbc
from hydrofeed.sources.registry import check_registry, read_registry, registry_fallback
from hydrofeed.sources.tables import (
    EQUIPMENT_SCHEMA, MART_SCHEMA, MEASURE_SCHEMA, POINT_SCHEMA, REGISTRY_SCHEMA, REQUEST_SCHEMA,
    SCHEMAS, SchemaError, enforce_schema, read_equipment, read_mart, read_measure, read_points,
    read_registry_table, read_requests, read_table, table_path,
)

__all__ = [
    "EQUIPMENT_SCHEMA", "MART_SCHEMA", "MEASURE_SCHEMA", "POINT_SCHEMA", "REGISTRY_SCHEMA",
    "REQUEST_SCHEMA", "SCHEMAS", "SchemaError", "check_registry", "enforce_schema",
    "read_equipment", "read_mart", "read_measure", "read_points", "read_registry",
    "read_registry_table", "read_requests", "read_table", "registry_fallback", "scan_jdbc",
    "scan_measure_jdbc", "table_path",
]
