"""Individual steps of a sighting import."""
