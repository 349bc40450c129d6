"""Models trained with Spark ML on the scraped products."""
