"""Daily pipeline stages (seed, extract, transform, publish) and their orchestration."""
