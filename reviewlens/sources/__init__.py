"""Readers for the review-site exports and writers for text and archive outputs."""
