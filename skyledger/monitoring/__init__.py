"""Operational reports on API availability, load tasks and data freshness."""
