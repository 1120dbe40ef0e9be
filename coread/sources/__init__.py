"""Parse raw tables and text files into typed rows: read events, the catalog, shelves and stage files."""
