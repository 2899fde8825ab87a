"""Data sources and sinks: input tables, CSV and JSON files, stored tables and scratch space."""
