"""Entity resolution for publishers, works and items."""
