"""DataFrame operators of the journey and visit jobs."""
