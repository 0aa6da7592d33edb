"""Structured Streaming jobs.

Each job reads an input table as a file stream and maintains result tables in its output directory,
alongside the stream's checkpoint. A call processes all available files and returns the current results;
calling it again with the same directory resumes from the checkpoint. Except for
`stream_settled_hours`, results are independent of arrival order and micro-batch boundaries.
"""
