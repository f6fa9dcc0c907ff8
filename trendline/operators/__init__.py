"""DataFrame-in, DataFrame-out operators: snapshot, scoring, ranking, merges, reads, rollups."""
