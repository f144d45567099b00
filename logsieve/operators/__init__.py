"""DataFrame -> DataFrame operators used by the batch and streaming jobs."""
