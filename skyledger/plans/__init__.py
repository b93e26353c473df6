"""Batch jobs that write data: extraction, the nightly load, repairs and exports."""
