"""Multi-series transformations: cleaning, features, metrics and reports."""
