"""Structured Streaming jobs: ingest decisions with blocklist state, monitoring and review expiry."""
