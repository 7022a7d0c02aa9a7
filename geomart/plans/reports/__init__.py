"""Reports for dashboards and analysts."""
