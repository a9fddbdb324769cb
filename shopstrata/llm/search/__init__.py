"""Exact maximum inner product search over a bit-sliced index."""
