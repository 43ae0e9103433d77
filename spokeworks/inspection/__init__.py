"""Intermediate results of the main batch job, for tracing how a fare, home location or total was derived."""
