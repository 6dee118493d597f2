"""Test helpers and naive reference implementations used to validate the library."""
