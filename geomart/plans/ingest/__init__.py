"""Ingestion jobs: convert API pages to CSV extracts, read landed files, and validate both."""
