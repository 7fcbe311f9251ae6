"""Operators and queries that prepare text corpora for language models."""
