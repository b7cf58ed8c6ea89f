"""Preparing text corpora for training language models.

Each module holds one operator: near-duplicate documents, lines, passages and
embeddings, quality scores, main text of web pages, source mixing, sequence
packing, compressed token files, exact vector search, hard negatives, whitened
embeddings and web archives.
"""
