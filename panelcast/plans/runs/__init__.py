"""End-to-end pipelines, from raw data to model comparison."""
