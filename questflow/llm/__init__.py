"""Operators for preparing training text: language ID, toxicity, deduplication, packing, archives."""
