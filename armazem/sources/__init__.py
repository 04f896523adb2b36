"""Raw source schemas, by-name ingest and table storage."""
