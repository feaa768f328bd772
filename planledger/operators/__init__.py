"""Reusable DataFrame transformations for reports, analyses and loads."""
