"""Data sources and sinks: input datasets, catalog tables, indexes and databases."""
