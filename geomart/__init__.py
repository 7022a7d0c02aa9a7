"""Geo-enriched incident marts on Spark: from raw fire and crime feeds to a star schema and its reports."""
