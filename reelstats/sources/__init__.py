"""Table readers, CSV export ingest and report writers."""
