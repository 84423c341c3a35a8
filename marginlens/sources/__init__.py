"""Table schemas, loading and cleaning, ingest with quarantine, and result storage."""
