"""Reusable DataFrame transformations for building jobs. None of them reads an input table."""
