"""Readers: every table is read with its declared schema."""
