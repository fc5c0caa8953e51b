"""Structured Streaming jobs: ingest, clean, state fold, scorecard, alerts."""
