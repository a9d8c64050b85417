"""Batch jobs composed from the operators, and helpers that inspect their physical plans."""
