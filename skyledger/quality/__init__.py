"""Data quality checks for data dropped during loads, upstream changes and anomalies."""
