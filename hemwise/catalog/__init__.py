"""Garment catalog: the shop feed, crawl data, size charts and their derived tables."""
