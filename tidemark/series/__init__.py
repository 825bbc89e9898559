"""Lazy DataFrame transformations from raw provider records to model-ready features."""
