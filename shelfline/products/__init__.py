"""Scraped product history: current records, prices, stock and text repair."""
