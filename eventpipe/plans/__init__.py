"""Physical plans: retry-safe table writes and the batch ingest."""
