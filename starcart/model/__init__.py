"""The star schema: staging, three dimensions, the sales fact and the wide table."""
