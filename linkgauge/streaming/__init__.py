"""Structured Streaming versions of staging, enrichment, labelling and scoring."""
