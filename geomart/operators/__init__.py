"""Domain-agnostic DataFrame operators: joins, row numbering, deduplication and sessionization."""
