"""Spark jobs that turn messy tables, web pages and file feeds into clean data and reports."""

__version__ = "0.1.0"
