"""Operators that prepare text, web archives and vectors for language-model training."""
