"""Spark warehouse loads, reporting marts and analytics for a handmade-goods marketplace."""
