"""DataFrame-to-DataFrame operators: annotation joins, lookups, merges, graph walks and extraction."""
