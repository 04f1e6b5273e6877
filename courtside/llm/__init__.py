"""Preparation of training text: scans, filters, duplicates, search, shards and packing."""
