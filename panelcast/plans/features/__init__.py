"""Feature engineering and preprocessing jobs."""
