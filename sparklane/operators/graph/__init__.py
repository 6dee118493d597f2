"""Weighted graph operators and community detection.

Edge DataFrames have `src`, `dst` and `weight` columns; label DataFrames have `vertex_id` and `community`.
"""
