"""Table definitions and utilities for reading, writing and publishing tables."""
