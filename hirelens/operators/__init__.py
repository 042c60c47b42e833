"""Operators over postings: cleaning, coercion to warehouse types, loading."""
