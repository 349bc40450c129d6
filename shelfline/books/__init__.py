"""The book export and the publisher database: cleaning, history and incremental merges."""
