"""Reports on staging and the store."""
