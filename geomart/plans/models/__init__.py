"""Modeling jobs on incident data: forecasting, classification, clustering and address matching."""
