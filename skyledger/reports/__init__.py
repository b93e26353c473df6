"""Read-only reports: dashboard datasets and summaries by city, location and time."""
