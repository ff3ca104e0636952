"""DataFrame-to-DataFrame transformations, independent of tables and paths."""
