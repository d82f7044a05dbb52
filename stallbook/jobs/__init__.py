"""Batch jobs. Each takes its input and output locations and publishes its tables atomically."""
