"""Structured Streaming ingest and incrementally maintained monthly claim frequency."""

from claimscope.streaming.ingest import claim_stream_ingest, sale_stream_ingest, sale_validity

__all__ = [
    "claim_stream_ingest",
    "sale_stream_ingest",
    "sale_validity",
]
