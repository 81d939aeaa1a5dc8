"""Label-to-id resolution and data-entry picklists."""
