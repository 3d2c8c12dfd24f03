"""DataFrame-to-DataFrame operators: windows, metrics, merges, ranking,
enrichment, traffic counts and report formatting."""
