"""Prepare a text corpus for language-model training: filter, deduplicate, scrub, tokenize, pack.

Nothing else in the library depends on this package.
"""
