"""Batch jobs that apply the operators and write tables under an output directory."""
