"""Structured Streaming job that keeps the keyed tables current as runs land."""

from civicmood.streaming.ingest import ingest_stream

__all__ = ["ingest_stream"]
