"""Data quality checks that count and list violations without rejecting rows."""
