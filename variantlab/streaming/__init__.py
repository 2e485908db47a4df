"""Streaming and incremental jobs: restartable ingest, recurrence and table refresh."""
