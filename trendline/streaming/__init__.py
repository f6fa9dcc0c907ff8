"""Structured Streaming jobs: feed ingest, newest tick per market, daily category rollup."""
