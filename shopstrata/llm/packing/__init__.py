"""Bin-pack tokenized documents into fixed-length training sequences."""
