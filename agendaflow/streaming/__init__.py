"""Structured Streaming jobs: booking upserts, outcome merges, settings requests, notice limits."""
