"""Migration from MySQL-family databases to Oracle: load scripts, direct loads, and pre- and post-migration checks."""
