"""Preparation of text corpora for training language models.

Each module holds one operation on the tables `documents`, `pages`,
`conversations`, `benchmark` and `labels`. Nothing else in the library
depends on this subpackage.
"""
