"""Structured Streaming jobs over the usage message stream."""

from keepwise.streaming.usage import (
    compact_stream_usage_daily,
    decode_usage_messages,
    ingest_usage_stream,
    read_stream_usage_daily,
    stream_usage_daily,
)

__all__ = ["compact_stream_usage_daily", "decode_usage_messages", "ingest_usage_stream", "read_stream_usage_daily", "stream_usage_daily"]
