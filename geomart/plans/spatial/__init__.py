"""Spatial jobs: polygon layers, grid aggregations and incident proximity."""
