"""Preparation of training text at corpus scale: filtering, deduplication, tokens and packing."""
