"""Structured Streaming versions of the download counts and repo ingest."""
