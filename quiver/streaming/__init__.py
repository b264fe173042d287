"""Structured Streaming: record and feed transports, micro-batch loads and
checkpointed per-feed state."""
