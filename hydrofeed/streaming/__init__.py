"""Structured Streaming forms of the rollup, export, ingest and coverage flows."""
