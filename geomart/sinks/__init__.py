"""Writers for table sets (in place or as atomic releases), incremental counts and input file validation findings."""
