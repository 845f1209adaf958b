"""Structured Streaming jobs: message landing, order queues, packing scans and
auto-replies, each with a batch twin in ``shopfloor.operators``."""
