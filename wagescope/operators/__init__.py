"""DataFrame operators: deduplication, rank selection, lookups, increments, checks, page parsing."""
