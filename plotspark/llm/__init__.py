"""Operators and a pipeline for preparing text corpora: filtering, deduplication,
redaction, extraction, tokenisation, packing and exact vector search.

Nothing outside this package imports it.
"""
