"""Data quality checks, schema contracts, source freshness and referential integrity."""
