"""The two curated tables, which share one schema, and their CSV exports."""
