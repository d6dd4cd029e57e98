"""Structured Streaming jobs that keep the sighting table and the postings
table current as new records and pages arrive."""
