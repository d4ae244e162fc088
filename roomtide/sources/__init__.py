"""I/O for source tables, the operational database, CSV output and persisted tables."""
