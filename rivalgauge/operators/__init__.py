"""Reusable DataFrame transformations that the jobs are composed of."""
