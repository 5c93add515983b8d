"""Operators for preparing language-model training data: filtering, deduplication, mixing, formatting and token output."""
