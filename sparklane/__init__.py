"""Spark jobs for access logs, shop listings, community detection and ad click models."""

__version__ = "0.1.0"
