"""Operators for preparing text corpora: filtering, near-duplicate removal, search, mixing and tokenising."""
