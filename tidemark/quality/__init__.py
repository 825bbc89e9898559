"""Data quality checks. Each returns its violations, so an empty result means the check passed.

A rule that evaluates to null is treated as unknown, not a violation, unless a check says otherwise.
"""
