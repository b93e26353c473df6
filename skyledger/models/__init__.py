"""Lightweight models trained on the silver table, with sufficient statistics computed as Spark aggregates."""
