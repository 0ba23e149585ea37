"""Rates, peaks and vaccination progress from epidemic panel data (daily reports per location)."""
