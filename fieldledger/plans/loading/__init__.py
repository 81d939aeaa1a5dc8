"""Ingestion of delivered files, species lists and reference data into typed tables."""
