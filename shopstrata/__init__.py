"""Incremental Bronze, Silver and Gold tables for a web shop's CSV feeds, on Apache Spark."""
