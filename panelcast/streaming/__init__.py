"""Streaming queries. Each stores its tables and checkpoint in one output directory and resumes from there."""
