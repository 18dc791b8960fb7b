"""Preparation of language-model training data: filters, de-duplication, tokens, mixing and search."""
