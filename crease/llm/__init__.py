"""Cleaning, scoring and mixing of text documents for language-model training sets."""
