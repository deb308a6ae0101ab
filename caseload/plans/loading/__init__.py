"""Ingestion of raw exports and change messages into case tables."""
