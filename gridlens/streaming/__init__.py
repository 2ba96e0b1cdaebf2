"""Structured Streaming forms of enrichment, detection, publishing, logging and status."""
