"""Operators that build search URLs from a shop's categories and extract goods and stores from crawled search pages."""
