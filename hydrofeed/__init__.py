"""hydrofeed: roll up and export water and sewage telemetry with Spark.

Subpackages:

* ``functions`` - column expressions (buckets, clamping, tag and period parsing)
* ``sources`` - readers for the readings table, the asset hierarchy, the sensor
  registry and the consumption mart
* ``operators`` - DataFrame-to-DataFrame steps (filters, joins, rollups, checks)
* ``plans`` - end-to-end flows built from the operators (feeds, backfills, replays)
* ``sinks`` - delimited files, ZIP archives, manifests, publication, partition refresh
* ``streaming`` - the same flows on Structured Streaming
* ``jobs`` - runnable jobs over a folder of tables, one per export or report
"""

__version__ = "0.1.0"
