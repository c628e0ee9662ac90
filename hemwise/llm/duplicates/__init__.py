"""Near-duplicate detection: represent texts as sets of hashes and cluster them by similarity."""
