"""Import logic shared by batch and streaming jobs. Each import processes one batch against a store."""
