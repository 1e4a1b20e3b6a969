"""Operators for preparing language-model training text: dedup, filters, sharding, tokens."""
