"""Default parameters of the runnable jobs.

The export window covers the readings period of the sample deployment; a
scheduled run and a backfill take their instants from it. Every job takes
these as keyword arguments, so a production run passes its own.
"""

# Export window of the telemetry feed and its reports, both ends included.
EXPORT_START = "2024-01-01 00:00:00"
EXPORT_END = "2024-03-16 00:00:00"

# Instant of a polling run: microseconds on purpose, since a run's clock has them.
RUN_AS_OF = "2024-02-20 14:37:12.345678"

# The coverage report looks back to this date.
COVERAGE_SINCE = "2022-01-01 00:00:00"

# Readings at or after this instant make a registered sensor count as collecting.
AUDIT_SINCE = "2024-03-01 00:00:00"

# Instant of the regular consumption export (delivers the month before).
CONSUMPTION_AS_OF = "2024-03-05 06:00:00"

# Snapshot keys re-exported by a partition refresh.
REFRESH_KEYS = ("20240101", "20240215")

# Names that prefix delivered files.
TELEMETRY_SOURCE = "TELEMETRY"
CONSUMPTION_SOURCE = "CONSUMPTION"
CONSUMPTION_PREFIX = "consumption"

# Silence longer than this is reported as a gap.
SILENCE_THRESHOLD = "1 hour"

# A sensor is stuck once it sent one value for this long, at this many instants or more.
STUCK_THRESHOLD = "1 hour"
STUCK_INSTANTS = 3

# Points with this word in their name measure flow.
FLOW_WORD = "vazão"

# Hours compared with the weeks before them, and how many deviations count as odd.
ANOMALY_START = "2024-03-04 00:00:00"
ANOMALY_DEVIATIONS = 4
