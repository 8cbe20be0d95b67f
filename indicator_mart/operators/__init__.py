"""Reusable DataFrame transformations for loads, checks and analyses."""
