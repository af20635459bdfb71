"""Preparation of language-model training text: cleaning, deduplication, mixing and formatting."""
