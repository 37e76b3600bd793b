"""Preparing text for language-model training: tokens, duplicates, quality, personal data."""
