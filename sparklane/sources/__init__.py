"""Batch and streaming readers for stored tables and raw files."""
