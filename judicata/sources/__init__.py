"""Readers of the raw crawled inputs and writers of result tables."""
