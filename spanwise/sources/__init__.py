"""Readers and writers for CSV exports, sorted files and persisted tables."""
