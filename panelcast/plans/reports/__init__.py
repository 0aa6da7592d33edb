"""Jobs that build the source tables for charts and business reports."""
