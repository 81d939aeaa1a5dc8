"""Backfilling staging with the ids of stored entities."""
