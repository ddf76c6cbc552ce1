"""DataFrame -> DataFrame steps of the batch and live jobs."""
