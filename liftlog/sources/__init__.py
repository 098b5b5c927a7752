"""Data sources and sinks: exports, Parquet tables, the store and scratch space."""
