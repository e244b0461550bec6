"""Lightweight models of record changes, with features and training sets computed in Spark."""
