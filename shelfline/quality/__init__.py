"""Data quality audits for issues that cleaning, deduplication and joins would otherwise hide."""
