"""DataFrame transformations for merging, cleaning, validation and aggregation."""
