"""Incremental jobs over reading files as they arrive."""
