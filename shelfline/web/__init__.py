"""Shop websites: fetching pages, extracting products and analysing the link graph."""
