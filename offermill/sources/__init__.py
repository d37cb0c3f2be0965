"""I/O for CSV feeds, published tables, the line archive and temporary workspaces."""
