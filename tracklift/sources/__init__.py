"""Data I/O: schema definitions, file utilities, upsert tables and the feature store."""
