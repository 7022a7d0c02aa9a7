"""Incrementally loaded tables and change reports."""
