"""Predefined analyses, with one package per subject area.

In each package, ``jobs`` contains the entry points that take ``(spark, data_dir)``, ``sql`` has
independent DuckDB reference queries for the tests, and the other modules implement the DataFrame
transformations.
"""

SUBJECT_AREAS = (
    "store",
    "epidemic",
    "property_sales",
    "schedules",
    "home_runs",
    "emissions",
    "payroll",
    "clustering",
)
