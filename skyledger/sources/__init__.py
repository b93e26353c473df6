"""Data sources and sinks: the API, the landing folder, stored tables and exported snapshots."""
