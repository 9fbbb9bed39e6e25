"""Deduplication of long repeated substrings across a corpus."""
