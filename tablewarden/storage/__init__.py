"""Table fragmentation analysis: how much space is free, whether a rebuild is worthwhile, and when to run it."""
