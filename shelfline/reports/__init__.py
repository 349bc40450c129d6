"""Exact summaries and sketch-based estimates of the catalog."""
