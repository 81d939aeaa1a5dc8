"""Applying new releases of the reference tables."""
