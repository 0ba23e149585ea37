"""Reusable, skew-safe DataFrame transformations. None shuffles all rows of a key to one task."""
