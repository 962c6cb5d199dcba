"""Data sources and storage: input tables, lake tables, the warehouse and scratch space."""
