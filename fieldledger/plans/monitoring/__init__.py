"""Individual steps of a transect import."""
