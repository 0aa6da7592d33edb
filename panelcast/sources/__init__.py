"""Readers for tables and raw documents, and sinks for job output."""
