"""Preparation of language-model training text: scoring, deduplication, filtering, mixing, encoding."""
