"""Change data capture (CDC): merging updates into stored tables, and point-in-time lookups."""
