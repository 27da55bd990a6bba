"""Operators that clean, score and encode a text corpus for language-model training."""
