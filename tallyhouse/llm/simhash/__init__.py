"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""
