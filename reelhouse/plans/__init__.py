"""The queries, grouped by the shape of data they read."""
