"""Structured Streaming jobs: the live detector, request ingest and event-time alerts."""
