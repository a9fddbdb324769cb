"""Near-duplicate document detection using SimHash fingerprints."""
