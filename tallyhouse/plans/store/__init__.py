"""Validate a store's flat sales files, load a normalized warehouse, and report on either source."""
