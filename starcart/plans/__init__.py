"""End-to-end jobs: refresh the star schema, export it, load it for SQL and generate reports."""
