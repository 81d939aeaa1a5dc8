"""Maintenance of staging, the store and the synthesis table."""
