"""Jobs of the warehouse: layer loads, the dimensional model, reports,
checks, curation and analytics, each composed from DataFrame operations."""
