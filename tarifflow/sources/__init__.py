"""Readers and writers of the review tables."""
