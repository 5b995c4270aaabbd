"""DataFrame-to-DataFrame operators: cleaning, ordered scans, paths, pruning and the graph."""
