"""Feature profiling and feature selection jobs."""
