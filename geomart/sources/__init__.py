"""Readers for the raw tables, landed CSV files, GeoJSON maps and logged API pages."""
