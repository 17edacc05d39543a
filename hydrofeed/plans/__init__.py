"""End-to-end flows: telemetry feeds, backfills, replays, consumption deliveries."""
