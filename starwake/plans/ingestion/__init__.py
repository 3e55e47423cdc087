"""Ingest search hits into the raw layer, staging and history."""
