"""Preparation of training text: filtering, deduplication, scanning, formatting, packing and sharding."""
