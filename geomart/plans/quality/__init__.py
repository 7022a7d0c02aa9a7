"""Data quality jobs: validate the feeds, audit what cleaning drops, and repair recoverable records."""
