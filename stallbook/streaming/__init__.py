"""Structured Streaming versions of the loads and reports. Each micro-batch is published exactly once."""
