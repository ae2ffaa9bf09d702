"""Batch question answering over a table of natural-language questions."""
