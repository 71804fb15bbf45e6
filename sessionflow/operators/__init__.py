"""DataFrame-to-DataFrame operators: filters, deduplication, merges, sessions, heavy hitters."""
