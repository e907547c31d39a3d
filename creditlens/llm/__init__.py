"""Preparing documents for language-model training: cleaning, deduplication, tokenising and scoring."""
