"""Storage for scratch tables, job outputs with success markers, and incrementally loaded tables."""
