"""End-to-end jobs that import data into a store."""
