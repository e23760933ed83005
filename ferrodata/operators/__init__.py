"""DataFrame transforms: matching, clock alignment, accuracy, search, codes."""
