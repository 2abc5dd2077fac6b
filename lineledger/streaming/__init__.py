"""Structured Streaming jobs."""

from lineledger.streaming.ingest import bronze_stream, start_bronze_stream

__all__ = ["bronze_stream", "start_bronze_stream"]
