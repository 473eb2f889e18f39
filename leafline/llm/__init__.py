"""Preparation of text corpora for training language models.

Quality scores, language, personal data, repeated passages and lines, near
duplicates, benchmark passages, packing, vector search and URL rules. Nothing
else in the library depends on this package.
"""
