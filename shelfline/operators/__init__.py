"""Domain-agnostic DataFrame operators: ranking, salted joins, graph algorithms and similarity."""
