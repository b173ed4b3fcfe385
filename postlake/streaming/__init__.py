"""Structured Streaming jobs. Each can be stopped at any point and resumed from its checkpoint
without data loss or duplicates, and none drops late-arriving rows.
"""
