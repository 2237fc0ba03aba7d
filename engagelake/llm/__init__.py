"""Preparing text for training language models: tokens, quality, language, duplicates, packing.

Every module works on any table with an id and a text column and reads whole texts.
Nothing outside this package depends on it.
"""
