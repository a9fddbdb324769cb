"""Data sources and storage: landing areas, the processed-file ledger and tables."""
