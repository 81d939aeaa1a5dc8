"""Jobs that process sighting and site geometries."""
