"""Input readers, and writers for tables and intermediate results."""
