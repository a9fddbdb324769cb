"""Smoothed trigram language model of a full corpus, stored as a sharded Elias-Fano trie."""
