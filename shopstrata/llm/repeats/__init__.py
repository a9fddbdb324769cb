"""Substring deduplication: remove long passages that occur earlier in the corpus."""
