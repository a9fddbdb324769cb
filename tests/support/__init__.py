"""Test data, a Python reference implementation of the job, and result comparison helpers."""
