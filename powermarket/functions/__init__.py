"""Column expressions for exact arithmetic, UTC dates and times, bronze paths, archives and XML parsing."""
