"""Data sources and sinks: raw tables, uploaded files and the output store."""
