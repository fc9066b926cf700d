"""Data sources and sinks: table definitions, the store, text files and scratch space."""
